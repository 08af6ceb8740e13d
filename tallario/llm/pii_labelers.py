"""PII rules, candidate generators and the weak labelers that vote on candidates: +1 positive, -1 negative, 0 abstain.

Patterns use Java regex syntax. Possessive quantifiers and look-behinds keep matching linear and prevent stack overflows
on any input, without changing what the patterns match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A labeler takes a struct of the candidate's ``text`` and the context ``before`` and ``after`` it.
Labeler = Callable[[Column], Column]
Test = Callable[[Column], Column]

# Gazetteers: common names in English, Spanish, French and German, and words that end non-person entity names.
GIVEN_NAMES = (
    "alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elizabeth emily emma "
    "hans james jane jean jennifer jessica john jose josé juan julia klaus laura linda lucia luis maria maría marie "
    "mary michael michel miguel monika patricia paul pedro peter pierre richard robert rosa sarah sophie stefan susan "
    "thomas ursula william"
).split()
SURNAMES = (
    "becker bernard brown davis doe dubois dupont durand fernandez fischer flores garcia garcía gonzalez johnson jones "
    "lopez lópez martin martinez meyer miller moreau müller perez pérez quispe rodriguez sanchez schmidt schneider "
    "smith taylor wagner weber williams wilson"
).split()
SURNAME_STOPWORDS = "avenue bank city company corporation inc institute license ltd policy road street university".split()
STREET_WORDS = "avenida avenue boulevard calle drive lane road rue street".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo".split()
TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org pe uk".split()
# Card number prefixes of the major issuers, and the most common IBAN country codes.
CARD_ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|3[47]|6011|65"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# Context words indicating that the following number is not PII.
NON_PII_CUES = "build|invoice|isbn|order|part|ref|serial|sku|tracking|version"

EMAIL_LOCAL = "[A-Za-z0-9._%+-]"
IPV4_PATTERN = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\b\.?){4}$"
# National phone number formats: two North American, one French and one German.
PHONE_FORMATS = (
    r"\(\d{3}\) ?\d{3}-\d{4}",
    r"\d{3}([.-])\d{3}\1\d{4}",
    r"0\d(?:[ .]\d\d){4}",
    r"0\d{2,4}[ /]\d{6,8}",
)
CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,24}+"
TITLES = "Mrs|Mr|Ms|Dr|Prof|Herr|Frau|Mme|Sra|Sr"


@dataclass(frozen=True)
class Rule:
    """Identifies PII by format alone. ``needs`` is a cheap prefilter pattern that every match contains."""

    kind: str
    pattern: str
    needs: str
    valid: Test


@dataclass(frozen=True)
class CandidateGenerator:
    """A pattern that matches candidate PII spans, and the labelers that vote on them."""

    kind: str
    pattern: str
    needs: str
    labelers: dict[str, Labeler]


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(text: Column) -> Column:
    digits = F.transform(
        F.split(F.reverse(_extract_digits(text)), ""),
        lambda digit, i: (F.ascii(digit) - 48) * (1 + i % 2),
    )
    checksum = F.aggregate(
        digits,
        F.lit(0),
        lambda acc, digit: acc + F.when(digit > 9, digit - 9).otherwise(digit),
    )
    return F.when(
        F.length(_extract_digits(text)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(text: Column) -> Column:
    rotated = F.regexp_replace(F.replace(text, F.lit(" ")), "^(....)(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def _vote(positive: Column, negative: Column | None = None) -> Column:
    return F.when(positive, 1).otherwise(
        0 if negative is None else -negative.cast("int")
    )


def _make_validation_labeler(predicate: Test) -> Labeler:
    return lambda span: F.when(predicate(span["text"]), 1).otherwise(-1)


def _make_veto_labeler(predicate: Test) -> Labeler:
    return lambda span: F.when(predicate(span["text"]), 0).otherwise(-1)


def _make_regex_labeler(
    positive_pattern: str, negative_pattern: str | None = None
) -> Labeler:
    return lambda span: _vote(
        span["text"].rlike(positive_pattern),
        span["text"].rlike(negative_pattern) if negative_pattern else None,
    )


def _make_dictionary_labeler(
    positive_words: list[str],
    position: int | None = None,
    negative_words: list[str] | None = None,
) -> Labeler:
    """Build a labeler that looks up the candidate's word at ``position``, or all of its words by default."""

    def labeler(span: Column) -> Column:
        tokens = F.split(F.lower(span["text"]), r"\P{L}+")
        tokens = tokens if position is None else F.slice(tokens, position, 1)
        return _vote(
            F.arrays_overlap(tokens, _build_word_array(positive_words)),
            (
                F.arrays_overlap(tokens, _build_word_array(negative_words))
                if negative_words
                else None
            ),
        )

    return labeler


def _build_word_array(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _make_context_labeler(
    positive_cues: str, negative_cues: str = NON_PII_CUES, max_words_between: int = 2
) -> Labeler:
    """Build a labeler that looks for a cue shortly before the candidate, on the same line."""

    def follows_cue(span: Column, cues: str) -> Column:
        return span["before"].rlike(
            rf"(?iU)\b(?:{cues})\b(?:[^\w\n]+\w+){{0,{max_words_between}}}[^\w\n]*\z"
        )

    return lambda span: _vote(
        follows_cue(span, positive_cues), follows_cue(span, negative_cues)
    )


RULES = (
    Rule(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL})){EMAIL_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda text: F.lit(True),
    ),
    Rule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "[0-9]",
        lambda text: text.rlike(IPV4_PATTERN),
    ),
    Rule("card", "[0-9](?:[ -]?[0-9])++", "[0-9]", _passes_luhn),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        lambda text: F.length(_extract_digits(text)).between(9, 15),
    ),
)

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.])[\w.]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}+){1,4}+",
        r"[\[(][aA][tT]",
        {
            "regex": _make_regex_labeler(r"(?i)[\[(]dot[\])]"),
            "providers": _make_dictionary_labeler(MAIL_PROVIDERS),
            "domains": _make_dictionary_labeler(TOP_LEVEL_DOMAINS, -1),
            "context": _make_context_labeler(
                "e-?mail|contact|write|reach|correo|courriel"
            ),
        },
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}+::?+){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
        ":",
        {
            "regex": _make_regex_labeler("::|(?::.*){7}", r"^\d\d?:\d\d:\d\d$"),
            "networks": _make_regex_labeler(
                "(?i)^(?:2[0-9a-f]{3}|fe80|fd[0-9a-f]{2}):"
            ),
            "context": _make_context_labeler("ip|ipv6|address|host|client|from"),
        },
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?<![\w.-][0-9])[0-9]{3}(?:[ .-]?[0-9]{4}){3}(?!\w)",
        "[0-9]",
        {
            "regex": _make_regex_labeler(r"^\d{4}(\D)\d{4}\1\d{4}\1\d{4}$"),
            "checksum": _make_validation_labeler(_passes_luhn),
            "issuers": _make_regex_labeler(f"^(?:{CARD_ISSUER_PREFIXES})", "^[01789]"),
            "context": _make_context_labeler(
                "card|credit|debit|visa|mastercard|tarjeta|carte|kreditkarte"
            ),
        },
    ),
    CandidateGenerator(
        "phone",
        r"(?=[(0-9])(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"(?:[0-9]{2,4}[ .-]){0,3}[0-9]{2,8}+(?![ .-]?\d|\w)",
        "[0-9]",
        {
            "regex": _make_regex_labeler(f"^(?:{'|'.join(PHONE_FORMATS)})$"),
            "length": _make_veto_labeler(
                lambda text: F.length(_extract_digits(text)).between(7, 12)
            ),
            "area_codes": _make_regex_labeler(r"^\([2-9]\d\d\)"),
            "context": _make_context_labeler(
                "phone|tel|telephone|call|mobile|cell|fax|telefon|teléfono|téléphone"
            ),
        },
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9](?<![\w-][0-9])(?:[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}|[0-9]{7}[A-Z]?)(?![\w-])",
        "[0-9]",
        {
            "regex": _make_regex_labeler(r"^(?:\d{3}-\d\d-\d{4}|\d{8}[A-Z])$"),
            "issued_ranges": _make_regex_labeler(
                r"^(?!000|666|9)\d{3}([ -]?)(?!00)\d\d\1(?!0000)\d{4}$", r"^\d{3}[ -]"
            ),
            "context": _make_context_labeler(
                "ssn|social security|dni|passport|national id"
            ),
        },
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        "[0-9]",
        {
            "checksum": _make_validation_labeler(_passes_mod_97),
            "countries": _make_regex_labeler(f"^(?:{IBAN_COUNTRIES})"),
            "context": _make_context_labeler("iban|account|konto|cuenta|compte"),
        },
    ),
    CandidateGenerator(
        "birth_date",
        r"(?=[0-9A-S])(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4}"
        rf"|(?:\d\d? )?(?:{MONTHS})(?: \d\d?,)? \d{{4}})\b",
        "[0-9]",
        {
            "regex": _make_veto_labeler(lambda text: text.rlike(r"\b(?:19|20)\d\d\b")),
            "context": _make_context_labeler(
                "born|birth|birthday|dob|geboren|nacid[oa]|née? le",
                "published|released|updated",
            ),
        },
    ),
    CandidateGenerator(
        "address",
        rf"[0-9](?<![\w.,-][0-9])[0-9]{{0,4}}+(?: {CAPITALISED_WORD}){{2,4}}+(?!\p{{L}})",
        "[0-9]",
        {
            "regex": _make_regex_labeler(
                r" (?:St|Street|Ave|Avenue|Rd|Road|Blvd|Boulevard|Ln|Lane|Drive)$"
            ),
            "streets": _make_dictionary_labeler(STREET_WORDS),
            "context": _make_context_labeler(
                "address|lives? at|resides? at|ship to|adresse|dirección"
            ),
        },
    ),
    CandidateGenerator(
        "name",
        # Match a title and name, or the last two of a run of capitalised words, optionally after a known given name.
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{TITLES})\.?(?: {CAPITALISED_WORD}){{1,3}}+|(?=\p{{L}}++ \p{{Lu}})"
        rf"(?:(?iu:{'|'.join(GIVEN_NAMES)}) )?{CAPITALISED_WORD} (?:\p{{Lu}}\. )?"
        rf"(?!(?:{TITLES})\b){CAPITALISED_WORD}(?! \p{{Lu}}))(?!\p{{L}})",
        r"\p{Lu}",
        {
            "regex": _make_regex_labeler(rf"^(?:{TITLES})\b"),
            "given_names": _make_dictionary_labeler(GIVEN_NAMES),
            "surnames": _make_dictionary_labeler(SURNAMES, -1, SURNAME_STOPWORDS),
            "context": _make_context_labeler(
                "name is|name|dear|contact|signed|regards|patient|me llamo|m'appelle",
                "the",
                0,
            ),
        },
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(source.kind for source in (*RULES, *CANDIDATE_GENERATORS))
)

# Weak features that no labeler votes on. The span classifier learns their weights for each PII kind.
HINTS: dict[str, Labeler] = {
    "after_colon": lambda span: span["before"].rlike(r"[:=] ?\z"),
    "opens_sentence": lambda span: span["before"].rlike(r"(?:^|\n|[.!?] )\z"),
    "closes_clause": lambda span: span["after"].rlike(r"^(?:\z|[\n.,;)])"),
    "is_long": lambda span: F.length(span["text"]) > 12,
}
