"""Reading and writing topics, console lines and registries."""
