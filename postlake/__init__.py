"""postlake: social-post engagement analytics as Spark DataFrame jobs."""
