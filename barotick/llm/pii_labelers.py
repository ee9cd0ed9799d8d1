"""Candidate PII span extraction, and the labelers that vote on candidates: 1 for PII, -1 for not PII, 0 to abstain."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 3

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andrew anna antonio barbara carlos carmen catherine charles claire daniel david elizabeth emily emma
    francisco hans isabel james jane javier jean jennifer jessica john jose josé joseph juan julia karen klaus laura
    linda lucas luis maria maría marie mark mary matthew michael michel monika nicolas olivia patricia paul peter pierre
    richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown clark davis doe dubois durand fernandez fischer garcia garcía gonzalez harris
    hernandez hoffmann jackson johnson jones laurent lee lopez lópez martin martinez meyer miller moore moreau müller
    perez robinson rodriguez sanchez schmidt schneider smith taylor thompson wagner walker weber williams
    wilson""".split()
)
# Capitalised words that indicate a place, an organisation, a title or just the start of a sentence.
NON_PERSON_WORDS = frozenset(
    """and avenue bank city college company corporation county east for foundation from general in inc institute lake
    license ltd national new north of public river road san south states street that the this to united university
    version west with""".split()
)
# Major card issuer prefixes, well-known access key prefixes, and common top-level domains.
ISSUER_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "gov", "de", "es", "fr", "uk")
# Context words that mark the following span as personal, or as a technical or business identifier.
POSSESSIVES = frozenset("my his her your me mon ma mein meine".split())
TECHNICAL_CUES = frozenset(
    "build checksum commit digest hash invoice isbn md5 order serial sha sku version".split()
)

_WORD_PATTERN = re.compile(r"[^\W_]+")
_CAPITALISED_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_TITLE_PATTERN = r"(?:Mr|Mrs|Ms|Dr|Prof)\.? "


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    values = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text).is_global
    except ValueError:
        return False


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, defined by a regex pattern, context cue words and an optional validator.

    A match of a ``certain`` kind is PII if it passes ``check`` and is dropped otherwise. ``run`` matches text that
    can be skipped when ``pattern`` fails at its start, as no match can begin inside it. This keeps the search linear.
    """

    name: str
    pattern: str
    cues: str
    check: Callable[[str], bool | None] = lambda text: None
    certain: bool = False
    run: str = "(?!)"


_MAIL_CUES = "contact email mail write"
_IP_CUES = "address client host ip"
_CARD_CUES = "account amex card credit iban mastercard visa"
_PHONE_CUES = "call cell fax mobile phone reach tel telephone"
PII_KINDS = (
    PiiKind(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        _MAIL_CUES,
        lambda text: True,
        certain=True,
        run="[A-Za-z0-9._%+-]+",
    ),
    PiiKind(
        "ip",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        _IP_CUES,
        _is_ipv4,
        certain=True,
        run="[0-9]+",
    ),
    PiiKind("card", "[0-9](?:[ -]?[0-9])+", _CARD_CUES, _is_card, certain=True),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
        certain=True,
    ),
    PiiKind(
        "spelled_email",
        r"\b[\w.]{1,40} ?[\[(]at[\])] ?\w{1,40}(?:(?: ?[\[(]dot[\])] ?|\.)\w{1,20})+",
        _MAIL_CUES,
    ),
    PiiKind(
        "ipv6",
        r"\b[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{0,4}){2,6}:[0-9a-fA-F]{1,4}\b",
        _IP_CUES,
        _is_ipv6,
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _CARD_CUES,
        _is_iban,
    ),
    PiiKind(
        "account",
        r"\b[0-9]{4}(?:[ -]?[0-9]{4}){2,3}[0-9]{0,3}\b",
        _CARD_CUES,
        lambda text: _is_card(text) or None,
    ),
    PiiKind(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        "security social ssn",
        _is_social_security_number,
    ),
    PiiKind(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _PHONE_CUES,
    ),
    PiiKind(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "birth born dob",
    ),
    PiiKind(
        "secret",
        rf"\b(?:(?:{'|'.join(KEY_PREFIXES)})[\w-]{{16,}}|[0-9a-fA-F]{{32,}})",
        "apikey bearer key passwd password secret token",
    ),
    PiiKind(
        "address",
        rf"\b[0-9]{{1,5}} (?:{_CAPITALISED_PATTERN} ){{1,3}}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)\b",
        "address live lives living resides ship",
        lambda text: True,
    ),
    PiiKind(
        "name",
        rf"(?:{_TITLE_PATTERN}|{_CAPITALISED_PATTERN} ){_CAPITALISED_PATTERN}(?: {_CAPITALISED_PATTERN})?",
        "dear name named regards signed sincerely",
        lambda text: bool(re.match(_TITLE_PATTERN, text)) or None,
    ),
)


class Candidate(NamedTuple):
    """A candidate span of the text in ``row``, with code point offsets and lower-cased context words on each side."""

    row: int
    kind: PiiKind
    start: int
    end: int
    text: str
    before: list[str]
    after: list[str]

    @property
    def words(self) -> list[str]:
        """The lower-cased words in the span."""
        return _WORD_PATTERN.findall(self.text.lower())


def find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each PII kind, prefiltering the texts with a linear scan."""
    rows = _find_matching_rows(texts, "|".join(kind.pattern for kind in PII_KINDS))
    matching_texts = texts.take(rows)
    for kind in PII_KINDS:
        pattern = re.compile(f"({kind.pattern})|{kind.run}", re.ASCII)
        for index in _find_matching_rows(matching_texts, kind.pattern):
            text = matching_texts[index].as_py()
            for match in pattern.finditer(text):
                if match[1] and (not kind.certain or kind.check(match[1])):
                    start, end = match.span()
                    before = _WORD_PATTERN.findall(
                        text[max(start - CONTEXT_CHARACTERS, 0) : start].lower()
                    )[-CONTEXT_WORDS:]
                    after = _WORD_PATTERN.findall(
                        text[end : end + CONTEXT_CHARACTERS].lower()
                    )[:CONTEXT_WORDS]
                    yield Candidate(
                        int(rows[index]), kind, start, end, match[1], before, after
                    )


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def strict_form(candidate: Candidate) -> int:
    """Regex: vote according to whether the span passes its kind's checksum or strict format validation."""
    return {True: 1, False: -1, None: 0}[candidate.kind.check(candidate.text)]


def filler(candidate: Candidate) -> int:
    """Regex: vote against placeholders and noise (repeated characters, sequential digits or repeated words)."""
    return -bool(
        re.search(
            r"(\w)(?:[ -]?\1){7}|123.?45.?6.?789|^([^\W\d]{2,20}) \2\b", candidate.text
        )
    )


def given_name(candidate: Candidate) -> int:
    """Gazetteer: vote for spans with a known given name before the last word."""
    return int(not GIVEN_NAMES.isdisjoint(candidate.words[:-1]))


def surname(candidate: Candidate) -> int:
    """Gazetteer: vote for spans with a known surname after the first word."""
    return int(not SURNAMES.isdisjoint(candidate.words[1:]))


def impersonal_word(candidate: Candidate) -> int:
    """Gazetteer: vote against name candidates that contain a word from ``NON_PERSON_WORDS``."""
    return -(
        candidate.kind.name == "name"
        and not NON_PERSON_WORDS.isdisjoint(candidate.words)
    )


def known_issuer(candidate: Candidate) -> int:
    """Gazetteer: vote for known key prefixes and email TLDs, and against account numbers with no known issuer prefix."""
    if candidate.kind.name == "account":
        return -(not candidate.text.startswith(ISSUER_PREFIXES))
    has_known_tld = candidate.kind.name.endswith("email") and candidate.text.endswith(
        TOP_LEVEL_DOMAINS
    )
    return int(has_known_tld or candidate.text.startswith(KEY_PREFIXES))


def announced(candidate: Candidate) -> int:
    """Context: vote for spans preceded by a cue word for their kind."""
    return int(any(word in candidate.kind.cues.split() for word in candidate.before))


def possessed(candidate: Candidate) -> int:
    """Context: vote for non-name spans preceded by a possessive."""
    return int(
        candidate.kind.name != "name" and not POSSESSIVES.isdisjoint(candidate.before)
    )


def technical(candidate: Candidate) -> int:
    """Context: vote against spans preceded by a cue word for a technical or business identifier."""
    return -(not TECHNICAL_CUES.isdisjoint(candidate.before))


LABELERS = (
    strict_form,
    filler,
    given_name,
    surname,
    impersonal_word,
    known_issuer,
    announced,
    possessed,
    technical,
)
