"""End-to-end jobs over the landing tables, each taking a session and a tables folder."""
