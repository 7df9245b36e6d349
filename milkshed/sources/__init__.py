"""Input readers, and table and file storage on any file system that Spark supports."""
