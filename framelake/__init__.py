"""Object-detection analytics on Spark: from folders of images and videos to tables and reports."""

__version__ = "0.1.0"
