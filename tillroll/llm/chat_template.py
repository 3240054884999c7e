"""A chat template whose turns round-trip losslessly, regardless of their content.

Control tokens in a text or role are escaped with a backslash after the first character: ``</s>`` becomes ``<\\/s>``.
Tokens that already look escaped get an extra backslash, so escaping is reversible. All other text is unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
ROLE_DELIMITERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
# Turns with any other role are formatted as [ROLE]role[TEXT]text[/TEXT].
ROLE_MARK = "[ROLE]"
TEXT_MARK = "[TEXT]"
TEXT_END = "[/TEXT]"
TAG_SUFFIX_PATTERN = r"/?(?:SYS|INST|ROLE|TEXT)\]"
CONTROL_TOKEN_PATTERN = rf"</?s>|\[{TAG_SUFFIX_PATTERN}"
TURN_END_PATTERN = r"</s>|\[/(?:SYS|INST|TEXT)\]"
CONTROL_TOKEN_START_PATTERN = rf"(<(?=\\*+/?s>)|\[(?=\\*+{TAG_SUFFIX_PATTERN}))"


def escape(text: ColumnOrName) -> Column:
    """Escape all control tokens in the text."""
    return F.regexp_replace(text, CONTROL_TOKEN_START_PATTERN, r"$1\\")


def unescape(text: ColumnOrName) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"{CONTROL_TOKEN_START_PATTERN}\\", "$1")


def opening(role: Column) -> Column:
    """Return the opening delimiter for a turn with the given role."""
    role_cases = (
        F.when(role == name, delimiter)
        for name, (delimiter, _) in ROLE_DELIMITERS.items()
    )
    return F.coalesce(
        *role_cases, F.concat(F.lit(ROLE_MARK), escape(role), F.lit(TEXT_MARK))
    )


def closing(role: Column) -> Column:
    """Return the closing delimiter for a turn with the given role."""
    return F.coalesce(
        *(
            F.when(role == name, delimiter)
            for name, (_, delimiter) in ROLE_DELIMITERS.items()
        ),
        F.lit(TEXT_END),
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(turn, CONTROL_TOKEN_PATTERN)
        role_cases = (
            F.when(turn.startswith(delimiter), name)
            for name, (delimiter, _) in ROLE_DELIMITERS.items()
        )
        role = F.coalesce(*role_cases, unescape(fields[1]))
        text = unescape(F.element_at(fields, -1))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, TURN_END_PATTERN), ""), parse_turn
    )
