"""Web archives (WARC 1.1): writing pages, making whole-file gzip streams seekable, and reading records by offset.

Every step takes or returns a *manifest*, a table with one row per file. Each task attempt writes to unique file names,
and only files from the successful attempt are added to the manifest. A lost executor can therefore leave an orphan
file behind, but the manifest never lists an incomplete file.
"""
