"""Column expressions that parse a message into original text and nested '>' quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    btrim,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.frames import bind_once

_MARKERS = r"^[ \t>]*"
_BEFORE_CODE_FENCE = r"\n(?=[ \t]*```)"
# Matches a line like 'On Monday, Ada wrote:' before a quote, in English, German, French or Spanish.
_ATTRIBUTION = (
    r"(?md)^(?=.*:[ \t]*\n\s*>)(?=.*(?:wrote|writes|said|schrieb|a écrit|escribió)).*"
)
_SENTENCE_BOUNDARY = r" (?<=[.!?] )"
_MIN_SENTENCE_LENGTH = 20


def parse_quote_lines(text: Column) -> Column:
    """Parse text into structs of quote `level` (0 if unquoted) and `line` with markers stripped.

    Lines in fenced code blocks are never treated as quotes. Attribution lines are replaced with
    empty quoted lines.
    """
    normalised_text = concat(lit("\n"), regexp_replace(text, r"\r\n?", "\n"))

    def parse_prose_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _MARKERS, 0), lit(">"))
        content = when(level == 0, line).otherwise(regexp_replace(line, _MARKERS, ""))
        return struct(level.alias("level"), content.alias("line"))

    def parse_code_line(line: Column) -> Column:
        return struct(lit(0).alias("level"), line.alias("line"))

    def parse_section(section: Column, index: Column) -> Column:
        prose = split(regexp_replace(section, _ATTRIBUTION, ">"), "\n")
        code = transform(split(section, "\n"), parse_code_line)
        return when(index % 2 == 0, transform(prose, parse_prose_line)).otherwise(code)

    return flatten(transform(split(normalised_text, _BEFORE_CODE_FENCE), parse_section))


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines. Text without quotes is unchanged, and null becomes an empty string."""

    def join_unquoted_lines(lines: Column) -> Column:
        joined = array_join(F.filter(lines, lambda line: line.level == 0)["line"], "\n")
        cleaned = btrim(regexp_replace(joined, r"\n{3,}", "\n\n"), lit("\n"))
        return when(array_max(lines["level"]) > 0, cleaned)

    unquoted = when(
        text.contains(">"), bind_once(parse_quote_lines(text), join_unquoted_lines)
    )
    return coalesce(unquoted, text, lit(""))


def extract_passages(text: Column) -> Column:
    """Return a struct of quote `level`, `passage` hash and `chars` per paragraph, line and sentence.

    Case and whitespace are normalised, so paragraphs and sentences match regardless of line
    wrapping. A paragraph ends at a blank line or a change in quote level. Sentences under 20
    characters are too generic to match on, and are included only if they form a whole line or
    paragraph.
    """

    def normalise_line(line: Column) -> Column:
        normalised = trim(
            regexp_replace(lower(line.line), r"[\s\p{Z}]{2,}|[\s\p{Z}&&[^ ]]", " ")
        )
        return line.withField("line", normalised)

    def hash_passages(paragraph: Column) -> Column:
        return transform(
            _candidate_passages(paragraph["line"]),
            lambda passage: struct(
                paragraph[0].level.alias("level"),
                xxhash64(passage).alias("passage"),
                length(passage).alias("chars"),
            ),
        )

    lines = transform(parse_quote_lines(coalesce(text, lit(""))), normalise_line)
    return flatten(transform(bind_once(lines, _split_paragraphs), hash_passages))


def _split_paragraphs(lines: Column) -> Column:
    """Group non-blank lines into one array per paragraph."""

    def is_boundary(index: Column) -> Column:
        previous = get(lines, index - 1)
        current = get(lines, index)
        same_paragraph = (
            (previous.level == current.level)
            & (previous.line != "")
            & (current.line != "")
        )
        return ~same_paragraph.eqNullSafe(True)

    def slice_paragraph(start: Column, stop: Column) -> Column:
        return when(
            get(lines, start).line != "", F.slice(lines, start + 1, stop - start)
        )

    boundaries = F.filter(sequence(lit(0), size(lines)), is_boundary)
    paragraphs = bind_once(
        boundaries,
        lambda idx: zip_with(idx, F.slice(idx, 2, size(idx)), slice_paragraph),
    )
    return array_compact(paragraphs)


def _candidate_passages(lines: Column) -> Column:
    """Return the joined paragraph, followed by its lines and long sentences if it has several."""

    def append_parts(paragraph: Column) -> Column:
        sentences = F.filter(
            split(paragraph, _SENTENCE_BOUNDARY),
            lambda part: length(part) >= _MIN_SENTENCE_LENGTH,
        )
        parts = F.filter(concat(lines, sentences), lambda part: part != paragraph)
        return concat(array(paragraph), parts)

    return bind_once(array_join(lines, " "), append_parts)
