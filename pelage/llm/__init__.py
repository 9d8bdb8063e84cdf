"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface: packing into
fixed-length sequences, secret scans, line, passage, near and exact duplicate
removal, main-text extraction from HTML, chat formatting, language
identification and benchmark decontamination. :mod:`pelage.llm.jobs` applies
them to a folder of tables.
"""
