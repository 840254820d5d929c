"""Token-level chat template: content is tokenized separately, and special tokens are inserted as reserved ids."""

import base64
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import tiktoken

from neurotab.llm.vocabulary import BYTE_LEVEL_PATTERN, ID_TYPE

# The tokenizer splits a whitespace run before its last character, but overflows its stack on very long runs. Those are
# pre-split at the same position, which leaves the token ids unchanged. Only Python treats U+001C to U+001F as whitespace.
WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}{{1000,}}+(?!\Z)"
)
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens of a conversation: the `start` (BOS) token and the markers around each role's text.

    A role missing from `markers` has its name written between the first two `other_role` tokens; the third ends its text.
    Loss is computed on the text of `learned_roles`, and also on their closing marker if `learn_to_stop` is set.
    """

    start: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    def __post_init__(self):
        open_markers = [
            self.start,
            self.other_role[0],
            *(open_marker for open_marker, _ in self.markers.values()),
        ]
        if len(set(open_markers)) < len(open_markers) or not all(
            re.fullmatch(r"[^&#;0-9][^&]*", token) for token in self.controls
        ):
            raise ValueError(
                "Opening markers must differ, and no control string may look like part of an escape."
            )

    @property
    def controls(self) -> list[str]:
        """All special tokens, ordered by reserved id."""
        role_markers = (marker for pair in self.markers.values() for marker in pair)
        return list(dict.fromkeys([self.start, *role_markers, *self.other_role]))


class ChatCodec:
    """Encode and decode turns using byte-level `tiktoken` ranks. Reserved ids start after the base vocabulary."""

    def __init__(self, ranks: bytes, template: ChatTemplate = ChatTemplate()):
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self._template = template
        self.first_reserved = max(merges.values()) + 1
        self.reserved = {
            token: token_id
            for token_id, token in enumerate(template.controls, self.first_reserved)
        }
        self._roles = {
            self.reserved[open_marker]: role
            for role, (open_marker, _) in template.markers.items()
        }
        self._unsafe = re.compile(
            f"&(?=#)|(?={'|'.join(map(re.escape, template.controls))}).", re.DOTALL
        )
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=merges,
            special_tokens=self.reserved,
        )

    def escape(self, text: str) -> str:
        """Escape the first character of each special token or "&#" as a numeric reference, e.g. "&#91;INST]"."""
        return self._unsafe.sub(lambda match: f"&#{ord(match[0])};", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape`."""
        return re.sub(r"&#([0-9]+);", lambda match: chr(int(match[1])), text)

    def assemble(
        self, turns: Sequence[Turn], add_bos: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode turns into token ids and a 0/1 loss mask, prepending the start token if `add_bos` is set."""
        segments, loss_segments = [[self.reserved[self._template.start]] * add_bos], []
        for role, text in turns:
            if role in self._template.markers:
                open_marker, close_marker = self._template.markers[role]
            else:
                role_prefix, open_marker, close_marker = self._template.other_role
                segments += [[self.reserved[role_prefix]], self._encode(role)]
            if role in self._template.learned_roles:
                loss_segments.append(len(segments) + 1)
            segments += [
                [self.reserved[open_marker]],
                self._encode(text),
                [self.reserved[close_marker]],
            ]

        # Segment offsets are prefix sums of the lengths. The mask is the prefix sum of +1/-1 at each loss span's start/end.
        offsets = np.cumsum([0, *map(len, segments)])
        loss_indices = np.array(loss_segments, np.intp)
        deltas = np.zeros(offsets[-1] + 1, np.int8)
        deltas[offsets[loss_indices]] += 1
        deltas[offsets[loss_indices + 1 + self._template.learn_to_stop]] -= 1
        return np.concatenate([np.array(ids, ID_TYPE) for ids in segments]), np.cumsum(
            deltas[:-1], dtype=np.int8
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to text, keeping special tokens and leaving the content escaped."""
        return self._encoding.decode(ids.tolist())

    def turns(self, ids: np.ndarray) -> Iterator[Turn]:
        """Decode token ids produced by `assemble` back into turns."""
        n_bos = int(len(ids) > 0 and ids[0] == self.reserved[self._template.start])
        segments = iter(
            np.split(ids, np.flatnonzero(ids >= self.first_reserved))[1 + n_bos :]
        )
        for segment in segments:
            if segment[0] in self._roles:
                yield Turn(self._roles[segment[0]], self._content(segment))
            else:
                yield Turn(self._content(segment), self._content(next(segments)))
            next(segments)

    def learned_texts(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Return the unescaped text of each span where the loss mask is 1."""
        return list(
            map(
                self._content,
                np.split(ids, np.flatnonzero(np.diff(mask, prepend=0)))[1::2],
            )
        )

    def _content(self, ids: np.ndarray) -> str:
        return self.unescape(self.render(ids[ids < self.first_reserved]))

    def _encode(self, text: str) -> list[int]:
        text = self.escape(text)
        split_points = [
            match.end() - 1 for match in LONG_WHITESPACE_PATTERN.finditer(text)
        ]
        segments = (
            text[start:end]
            for start, end in zip(
                [0, *split_points], [*split_points, None], strict=True
            )
        )
        return [
            token
            for segment in segments
            for token in self._encoding.encode_ordinary(segment)
        ]
