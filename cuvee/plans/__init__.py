"""Jobs of (spark, folder) over the lab tables, and jobs over files named by URI."""
