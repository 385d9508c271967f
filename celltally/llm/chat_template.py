"""A chat template and tokenizer that escape text to prevent special-token injection."""

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import tiktoken

ASSISTANT = "assistant"

# Opening and closing turn markers for each standard role.
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
# Markers for custom roles: start of the role name, start of the text and end of the turn.
_ROLE, _TEXT, _END = "[ROLE]", "[TEXT]", "[/ROLE]"
CONTROL_STRINGS = (
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    _ROLE,
    _TEXT,
    _END,
)

# GPT-2-style pre-tokenization pattern, applied before byte-level BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of a pre-token, so very long runs are split.
_LONG_RUN_RE = re.compile(r"(\s{1024}|\S{1024})")
_NEEDS_ESCAPE_RE = re.compile(rf"\\|(?={'|'.join(map(re.escape, CONTROL_STRINGS))}).")
_ESCAPED_CHAR_RE = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Double each backslash and insert a backslash after the first character of each control string."""
    return (
        _NEEDS_ESCAPE_RE.sub(r"\g<0>\\", text)
        if any(char in text for char in "\\<[")
        else text
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied by :func:`escape`."""
    return _ESCAPED_CHAR_RE.sub(r"\1", text)


class ChatCodec:
    """Encode and decode chat turns. Each control string is one special token appended to the vocabulary."""

    def __init__(self, ranks: bytes):
        """Build the codec from ``ranks``, the contents of a tiktoken rank file."""
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self._first_control = max(merges.values()) + 1
        self._ids = {
            marker: self._first_control + index
            for index, marker in enumerate(CONTROL_STRINGS)
        }
        self._roles = {
            self._ids[start_marker]: role
            for role, (start_marker, _) in _ROLE_MARKERS.items()
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=merges,
            special_tokens=self._ids,
        )

    def encode(self, role: str, text: str) -> list[int]:
        """Encode one turn as token ids. For standard roles, only the first and last ids are markers."""
        if role in _ROLE_MARKERS:
            start_marker, end_marker = _ROLE_MARKERS[role]
            return [
                self._ids[start_marker],
                *self._text_ids(text),
                self._ids[end_marker],
            ]
        return [
            self._ids[_ROLE],
            *self._text_ids(role),
            self._ids[_TEXT],
            *self._text_ids(text),
            self._ids[_END],
        ]

    def formatted(self, ids: Sequence[int]) -> str:
        """Decode token ids to a string, preserving markers and escapes."""
        return self._encoding.decode(np.asarray(ids).tolist(), errors="strict")

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Decode token ids and yield ``(role, text)`` for each turn."""
        marker_positions = iter(np.flatnonzero(ids >= self._first_control))
        for start in marker_positions:
            role = self._roles.get(ids[start])
            if role is None:
                role_start, start = start, next(marker_positions)
                role = unescape(self.formatted(ids[role_start + 1 : start]))
            yield role, unescape(
                self.formatted(ids[start + 1 : next(marker_positions)])
            )

    def _text_ids(self, text: str) -> list[int]:
        text = escape(text)
        chunks = _LONG_RUN_RE.split(text) if len(text) > 1024 else [text]
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]
