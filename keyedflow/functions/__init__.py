"""Column expressions: text, byte codecs and Avro encoding."""
