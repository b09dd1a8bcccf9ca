"""Writers: the jobs table, message topics and report snapshot upserts."""
