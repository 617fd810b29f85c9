"""Entry points of the library's jobs.

Each job takes a Spark session and the folder holding the input tables, reads
what it needs and returns the result DataFrame without collecting it.
Parameters such as the run day default to what the data implies (the latest
search day), so a job can be scheduled without arguments.
"""
