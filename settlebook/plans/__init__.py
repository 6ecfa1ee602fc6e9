"""End-to-end pipelines that load the feeds, then build, publish, test and export the marts."""
