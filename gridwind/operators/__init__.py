"""DataFrame -> DataFrame building blocks of the downscaling jobs."""
