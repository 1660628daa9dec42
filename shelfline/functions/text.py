"""Unicode-aware text functions; Spark's ``trim`` and ``initcap`` only handle the ASCII space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"

# Match each whitespace run only from its start, so long strings are processed in linear time.
_TRIM_PATTERN = rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def is_blank(name: str) -> Column:
    """Check whether a value is null, empty or whitespace-only."""
    # Strings in this range start with a visible ASCII character, so they can skip the regex.
    starts_visible = F.col(name).between("!", "~")
    return F.isnull(name) | (
        ~starts_visible & F.col(name).rlike(rf"\A{WHITE_SPACE}*+\z")
    )


def fold(text: Column | str) -> Column:
    """Normalise text for comparison by trimming and lowercasing it."""
    return F.lower(trim(text))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters, so that ``ready-to-eat`` becomes ``Ready-To-Eat``."""

    def capitalise(token: Column) -> Column:
        word = F.concat(
            F.upper(F.left(token, F.lit(1))),
            F.substr(F.lower(token), _second_letter_position(token)),
        )
        return F.when(token.rlike(r"^\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def _second_letter_position(word: Column) -> Column:
    """Locate the second letter after lowercasing, which can expand the first to two characters."""
    return F.length(F.lower(F.left(word, F.lit(1)))) + 1
