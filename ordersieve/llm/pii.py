"""PII detection and redaction using only built-in Spark functions, with no shuffle.

A regular expression finds candidate spans, a validator checks them, and the surrounding context
words raise or lower each score. Offsets are zero-based code point indices with exclusive ends.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.llm import checksums
from ordersieve.llm.columns import bind, running, text_of, with_struct_fields

DEFAULT_SCORE_THRESHOLD = 0.5

_POSITIVE_CONTEXT_BOOST = 0.35
_NEGATIVE_CONTEXT_PENALTY = 0.2
_CONTEXT_CHARS_BEFORE = 40
_CONTEXT_CHARS_AFTER = 20
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

# Context words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "isbn",
    "sku",
    "serial",
    "invoice",
    "order",
    "tracking",
)
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "teléfono",
)
_IP_CONTEXT_WORDS = ("ip", "ipv4", "ipv6", "address", "host", "server", "client")

_EMAIL_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_CARD_PATTERN = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"

# Countries whose IBANs end in a full four-character group, keyed by IBAN length. The length is the
# only way to separate such an IBAN from a trailing uppercase word, such as a currency code.
_IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_PATTERNS = (
    *(
        rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    The leftmost non-overlapping matches of the Java regex `pattern` are validated by `confirm`, and
    valid matches get the base `score`. Texts that do not match the cheap `trigger` regex are skipped.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: Sequence[str]


# Java's regex engine recurses on each group repetition and retries a failed match at every offset.
# Possessive quantifiers and lookbehinds give the same matches in linear time and constant stack.
# These four base scores are high enough that context cannot drop them below `DEFAULT_SCORE_THRESHOLD`.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_PART_CHAR})){_EMAIL_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda candidate: F.lit(True),
        0.85,
        ("email", "mail", "mailto", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        checksums.is_ipv4,
        0.7,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?+[0-9])++",
        checksums.is_card_number,
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        checksums.is_phone_number,
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        "[0-9]",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(_IBAN_PATTERNS)})\b",
        checksums.is_iban,
        0.8,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    # `card` reads a card number and adjacent digits (e.g. the expiry date) as one invalid number.
    Recognizer(
        "adjoining_card",
        "[0-9]",
        rf"(?<=[0-9][\x20-]){_CARD_PATTERN}|{_CARD_PATTERN}(?=[\x20-][0-9])",
        checksums.is_card_number,
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        "[=:]",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        checksums.is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    # The remaining recognizers need a context word to reach the default threshold.
    Recognizer(
        "ssn",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        checksums.is_social_security_number,
        0.4,
        ("ssn", "social security"),
    ),
    Recognizer(
        "routing_number",
        "[0-9]",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        checksums.is_routing_number,
        0.3,
        ("routing", "aba"),
    ),
    Recognizer(
        "national_phone",
        "[0-9]",
        r"(?<![\w+(.-])(?<![0-9)]\x20)\(?[0-9]{2,5}\)?(?:[\x20.-][0-9]{2,8}){1,4}(?![0-9])",
        checksums.is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        "[=:]",
        r"""(?<=[=:]\x20?["']?)[A-Za-z0-9][A-Za-z0-9_+/-]{19,}+={0,2}""",
        checksums.mixes_letters_and_digits,
        0.35,
        ("token", "secret", "password", "passwd", "key", "apikey", "credential"),
    ),
)


def find_pii(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Add `pii_spans`: the `kind`, `start`, `end` and `score` of spans scoring at least `threshold`.

    Spans are ordered by recognizer, then by start offset. Spans of different kinds may overlap.
    Null or empty text yields an empty array.
    """
    spans = bind(
        text_of(text), lambda text_col: _spans(text_col, recognizers, threshold)
    )
    return with_struct_fields(docs, F.struct(spans.alias("pii_spans")))


def redact_pii(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and use the kind of the earliest span, or of the longest on a tie.
    Text with no spans, including null text, is left unchanged.
    """

    def redact(text_col: Column) -> Column:
        return bind(
            _spans(text_col, recognizers, threshold),
            lambda spans: F.when(F.size(spans) > 0, _redact_spans(text_col, spans)),
        )

    redacted = F.coalesce(bind(text_of(text), redact), F.col(text))
    return with_struct_fields(docs, F.struct(redacted.alias(text)))


def _spans(text: Column, recognizers: Sequence[Recognizer], threshold: float) -> Column:
    triggers = list(dict.fromkeys(recognizer.trigger for recognizer in recognizers))

    def run_recognizers(trigger_flags: Column) -> Column:
        spans_per_kind = [
            F.when(
                trigger_flags[triggers.index(recognizer.trigger)],
                _find_spans(text, recognizer),
            )
            for recognizer in recognizers
        ]
        return F.concat(
            *[
                F.coalesce(spans, F.array().cast(_SPANS_TYPE))
                for spans in spans_per_kind
            ]
        )

    scored_spans = bind(F.array(*map(text.rlike, triggers)), run_recognizers)
    return F.filter(scored_spans, lambda span: span["score"] >= threshold)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's validated and scored spans, or null if its pattern does not match.

    Spark does not return match positions, so offsets are derived from the cumulative lengths of
    the matches and the gaps between them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, recognizer.pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches,
            running(offset_deltas, lambda acc, x: acc + x),
            lambda match, end: F.when(
                recognizer.confirm(match),
                F.struct((end - F.length(match)).alias("start"), end.alias("end")),
            ),
        )
        return bind(
            _encode_utf32(text),
            lambda utf32_text: F.transform(
                F.array_compact(spans),
                lambda span: _score_span(utf32_text, span, recognizer),
            ),
        )

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: F.when(F.size(matches) > 0, build_spans(matches)),
    )


def _score_span(utf32_text: Column, span: Column, recognizer: Recognizer) -> Column:
    start, end = span["start"], span["end"]

    def compute_score(context: Column) -> Column:
        def contains_any(words: Sequence[str]) -> Column:
            alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
            return context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{alternation})s?(?!\p{{L}})"
            ).cast("int")

        positive = contains_any(recognizer.context)
        negative = contains_any(_NEGATIVE_CONTEXT_WORDS)
        adjusted = (
            recognizer.score
            + _POSITIVE_CONTEXT_BOOST * positive
            - _NEGATIVE_CONTEXT_PENALTY * negative
        )
        return F.least(F.round(adjusted, 4), F.lit(1.0))

    left_context = _substring_utf32(
        utf32_text, F.greatest(start - _CONTEXT_CHARS_BEFORE, F.lit(0)), start
    )
    context = F.concat_ws(
        "\n",
        left_context,
        _substring_utf32(utf32_text, end, end + _CONTEXT_CHARS_AFTER),
    )
    return F.struct(
        F.lit(recognizer.kind).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        bind(context, compute_score).alias("score"),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def replace_spans(
        sorted_spans: Column, utf32_text: Column, running_max_end: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_end, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            preceding_text = _substring_utf32(utf32_text, prev_end, span["start"])
            return F.when(
                span["start"] >= prev_end, F.concat(preceding_text, placeholder)
            )

        trailing_text = _substring_utf32(
            utf32_text, F.array_max(running_max_end), F.length(text)
        )
        return F.concat_ws("", F.transform(sorted_spans, build_segment), trailing_text)

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        running_max_end = running(sorted_spans["end"], F.greatest)
        inputs = F.struct(
            _encode_utf32(text).alias("wide"), running_max_end.alias("reach")
        )
        return bind(
            inputs,
            lambda bound: replace_spans(sorted_spans, bound["wide"], bound["reach"]),
        )

    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(F.array(span["start"], -span["end"]), span.alias("span")),
    )
    return bind(F.sort_array(keyed_spans)["span"], redact_sorted_spans)


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, because `substring` scans UTF-8 from the start."""
    return F.encode(text, "UTF-32")


def _substring_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Decode a slice of `_encode_utf32` output, prepending a BOM to preserve a leading U+FEFF."""
    byte_slice = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32")
