"""Operators that turn a crawl of documents and pages into training data.

Each module holds one operator: quality rules, repeated-passage removal,
source mixing, benchmark decontamination, page extraction, token counts,
sharding, personal-data spans, boilerplate lines and near-duplicate groups.
``queries`` applies each of them, with production parameters, to the tables
of one folder.
"""
