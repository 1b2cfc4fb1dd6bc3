"""Operators that preprocess a text corpus for language model training. The rest of the library does not depend on them.

Operators read only their documented columns, so extra input columns never collide with internal ones. Unless noted
otherwise, null text is treated as empty, rows with a null ID are skipped, and empty input produces empty output.
"""
