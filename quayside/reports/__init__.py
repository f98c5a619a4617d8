"""Read-only reports on the landing zone and the tables.

In this package, ``files`` holds feed files (one row per feed and file, with ``target_table``,
``multiline`` and ``_source_file``), and ``rows`` is the union of the bronze tables.
"""
