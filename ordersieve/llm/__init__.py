"""Operators that prepare text for training language models.

Nothing else in the library imports this subpackage. Unless documented otherwise, each
operator adds its columns to the input DataFrame and follows these rules:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full, without truncation.
- Duplicate rows are preserved, and empty input produces empty output.
- Output columns overwrite input columns of the same name. All other columns pass through.
"""
