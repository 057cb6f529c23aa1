"""linemill: batch and streaming jobs over text lines, traffic logs, order files,
small files and friendship lists, written as Spark DataFrame plans."""

__version__ = "0.1.0"
