"""End-to-end jobs over a table store, and the runnable reports and jobs
over a folder of exported tables."""
