"""Operations of a training-data pipeline: de-duplication, filtering, scoring and tokens.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of tables.
"""
