"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Every operator processes texts in full without truncation, returns no rows for empty input, and
reads only its documented columns, so other columns can have any name. Each operator documents how
it handles nulls, ties and duplicate rows. The rest of the library does not depend on this
subpackage.
"""
