"""End-to-end jobs over the raw extract folders: academic reports, film charts, indicator collections."""
