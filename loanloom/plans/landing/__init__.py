"""Landing zone jobs that parse and validate incoming data before it is loaded."""
