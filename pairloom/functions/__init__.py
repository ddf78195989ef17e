"""Column expressions shared by the operators. All run inside the JVM (no Python rows)."""

from pairloom.functions.render import list_text, render
from pairloom.functions.text import (
    code_point_length,
    is_blank_line,
    normalized_tokens,
    single_space_split,
)

__all__ = [
    "single_space_split",
    "normalized_tokens",
    "code_point_length",
    "is_blank_line",
    "render",
    "list_text",
]
