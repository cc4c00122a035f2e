"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

All operators follow three conventions. Null text is treated as an empty string. Extra input columns are never read,
regardless of their names. Empty input produces an empty result with the usual schema.
"""
