"""Chat template rendering, escaping and parsing using built-in Spark functions.

Special tokens in message text are escaped with a backslash after their first character: `[INST]`
becomes `[\\INST]`. Tokens that already look escaped get another backslash, so escaping is
reversible.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

from tallymill.llm.frames import let


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens that define a chat format.

    A conversation starts with `begin`, followed by each message wrapped in its role's opener and
    closer. Roles missing from `roles` use the `other` pair, prefixed with `name_mark` and the role
    name unless the role is null.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str] = ("[TURN]", "[/TURN]")
    name_mark: str = "[ROLE]"

    def __post_init__(self):
        tokens = self._marks()
        pairs = [*self.roles.values(), self.other]
        first_chars = {token[0] for token in tokens}
        if (
            not all(
                [
                    self.begin,
                    self.name_mark,
                    self.other[0],
                    *(closer for _, closer in pairs),
                ]
            )
            or len({self.name_mark, *(opener for opener, _ in pairs)}) <= len(pairs)
            or any(
                len(token) < 2 or "\\" in token or first_chars & set(token[1:])
                for token in tokens
            )
            or any(
                next_token.startswith(token)
                for token, next_token in zip(tokens, tokens[1:])
            )
        ):
            raise ValueError(
                "A template needs a different opener for each role, and control strings of two or "
                "more characters that hold no backslash and cannot overlap."
            )

    def escape(self, text: Column) -> Column:
        """Escape all special tokens. Text with no raw or escaped tokens is unchanged."""
        return regexp_replace(text, self._escape_points(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, rf"({self._escape_points()})\\", "$1")

    def opener(self, role: Column) -> Column:
        """Return the message prefix for `role`."""
        role_header = concat(lit(self.name_mark), self.escape(role))
        role_cases = [
            when(role == name, opener) for name, (opener, _) in self.roles.items()
        ]
        return coalesce(*role_cases, concat_ws("", role_header, lit(self.other[0])))

    def closer(self, role: Column) -> Column:
        """Return the message suffix for `role`."""
        role_cases = [
            when(role == name, closer) for name, (_, closer) in self.roles.items()
        ]
        return coalesce(*role_cases, lit(self.other[1]))

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into an array of (`role`, `text`) structs, or null if malformed.

        Parsing runs left to right. Each message ends at the first special token, so the grammar
        is unambiguous.
        """
        content_pattern = self._content()
        turn_patterns = [
            re.escape(opener) + content_pattern + re.escape(closer)
            for opener, closer in [*self.roles.values(), self.other]
        ]
        turn_patterns.append(
            re.escape(self.name_mark) + content_pattern + turn_patterns[-1]
        )
        body = substr(formatted, lit(len(self.begin) + 1))

        def parse_turns(raw_turns: Column) -> Column:
            is_full_match = concat_ws("", lit(self.begin), raw_turns) == formatted
            return when(
                is_full_match, transform(raw_turns, lambda turn: self._read_turn(turn))
            )

        return let(
            regexp_extract_all(body, lit(rf"\G(?:{'|'.join(turn_patterns)})"), 0),
            parse_turns,
        )

    def _read_turn(self, turn: Column) -> Column:
        def build_turn(role: Column, text_start: Column, closer: str) -> Column:
            text = substr(turn, text_start + 1, length(turn) - text_start - len(closer))
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        role_name = regexp_extract(
            turn, rf"\A{re.escape(self.name_mark)}({self._content()})", 1
        )
        prefix_length = length(role_name) + len(self.name_mark) + len(self.other[0])
        by_opener = {
            self.name_mark: build_turn(
                self.unescape(role_name), prefix_length, self.other[1]
            )
        }
        for role, (opener, closer) in [*self.roles.items(), (None, self.other)]:
            by_opener[opener] = build_turn(
                lit(role).cast("string"), lit(len(opener)), closer
            )
        longest_first = sorted(by_opener, key=len, reverse=True)
        return coalesce(
            *(
                when(turn.startswith(prefix), by_opener[prefix])
                for prefix in longest_first
            )
        )

    def _marks(self) -> list[str]:
        role_tokens = (token for pair in self.roles.values() for token in pair)
        return sorted({self.begin, self.name_mark, *self.other, *role_tokens} - {""})

    def _content(self) -> str:
        """Return a regex matching everything up to the next special token."""
        first_chars = re.escape("".join(sorted({token[0] for token in self._marks()})))
        return f"(?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, self._marks()))})[{first_chars}])*+"

    def _escape_points(self) -> str:
        """Return a regex matching the first character of a raw or escaped special token."""
        suffixes_by_char = {}
        for token in self._marks():
            suffixes_by_char.setdefault(re.escape(token[0]), []).append(
                re.escape(token[1:])
            )
        return "|".join(
            rf"{char}(?=\\*+(?:{'|'.join(suffixes)}))"
            for char, suffixes in suffixes_by_char.items()
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
)
