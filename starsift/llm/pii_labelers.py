"""PII candidate extraction and noisy labelers for weak supervision.

Each PII kind has a high-recall pattern that generates candidates. Four labelers then vote positive
(1), negative (-1) or abstain (0) on each candidate: a strict regular expression, a digit validator,
a gazetteer of words and prefixes, and the preceding context words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from ipaddress import IPv6Address
from typing import NamedTuple

import regex

from starsift.llm.pii_rules import (
    extract_digits,
    is_card_number,
    is_ip_address,
    is_phone_number,
)

# Prior accuracy of each labeler on (positive, negative) candidates, before the label model is
# fitted to the corpus.
LABELERS = {
    "regex": (0.9, 0.8),
    "digits": (0.995, 0.9),
    "gazetteer": (0.9, 0.7),
    "context": (0.95, 0.9),
}

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_WORD = regex.compile(r"\p{L}+")
_SHAPES = [
    (regex.compile(pattern), placeholder)
    for pattern, placeholder in ((r"\p{L}+", "a"), (r"\d", "9"))
]


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Common given names in English, German, French and Spanish.
GIVEN_NAMES = _word_set("""
    alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily
    emma françois hans isabel jacques james jane javier jean jennifer john jorge josé joseph juan
    julia jürgen klaus laura linda lucía luis manuel maria marie maría mary michael michel monika
    nathalie nicolas patricia paul pedro peter philippe pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang
""")
# Words indicating that a capitalised phrase is not a person's name.
NON_PERSON_WORDS = _word_set("""
    agency airport avenue bank city college company corporation department foundation gmbh group
    hospital hotel inc institute licence license ltd ministry museum public republic road school
    software states street the university version
""")
STREET_WORDS = _word_set("""
    allee ave avenida avenue blvd boulevard calle chemin court drive gasse lane paseo platz plaza rd
    road rue straße strasse street terrace weg
""")
MONTHS = _word_set("""
    january february march april may june july august september october november december
""")
MAIL_WORDS = _word_set(
    "aol com edu gmail gmx hotmail icloud net org outlook proton yahoo"
)
ROLE_MAILBOXES = _word_set(
    "abuse admin info noreply postmaster sales support webmaster"
)
# Card number prefixes of the major payment networks.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
# Prefixes of toll-free phone numbers and of private or reserved IP addresses.
TOLL_FREE_PREFIXES = ("0800", "1800", "800", "833", "844", "855", "866", "877", "888")
LOCAL_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.", "fe80:")
# API key and access token prefixes of well-known services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "eyJ",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xox",
)
IBAN_COUNTRIES = tuple("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split())
# Context words indicating that the following number is not PII.
NON_PII_CUES = _word_set("""
    article build checksum commit digest doi hash invoice isbn md model order part ref reference
    release revision section serial sha sku total tracking version
""")

Labeler = Callable[[str], int]


def _abstain(_: str) -> int:
    return 0


def _vote(yes: object, no: object) -> int:
    return -1 if no else int(bool(yes))


def _regex_labeler(yes: str = "(?!)", no: str = "(?!)") -> Labeler:
    positive_pattern = regex.compile(yes)
    negative_pattern = regex.compile(no)
    return lambda value: _vote(
        positive_pattern.fullmatch(value), negative_pattern.fullmatch(value)
    )


def _validator_labeler(is_valid: Callable[[str], bool], proves: bool) -> Labeler:
    """Build a labeler that votes -1 on invalid values. Valid values get 1 if `proves`, else 0."""
    return lambda value: int(proves) if is_valid(value) else -1


def _gazetteer_labeler(yes: frozenset[str], no: frozenset[str]) -> Labeler:
    def vote(value: str) -> int:
        words = _WORD.findall(value.lower())
        return _vote(yes.intersection(words), no.intersection(words))

    return vote


def _is_network_address(value: str) -> bool:
    if ":" not in value:
        return is_ip_address(value)
    try:
        return not IPv6Address(value).is_unspecified
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_social_security_number(value: str) -> bool:
    digits = extract_digits(value)
    area, group, serial = map(int, (digits[:3], digits[3:5], digits[5:]))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class PiiKind:
    """The candidate `pattern` and labeler configuration for one kind of PII.

    `hint` is a cheaper prefilter pattern that must match every text containing such a candidate.
    """

    pattern: str
    cues: frozenset[str]
    form: Labeler = _abstain
    digits: Labeler = _abstain
    gazetteer: Labeler = _abstain
    hint: str = "[0-9]"

    def votes(self, value: str, preceding_words: list[str]) -> tuple[int, ...]:
        """Return votes in `LABELERS` order. The nearest cue word determines the context vote."""
        cue_votes = (
            _vote(word in self.cues, word in NON_PII_CUES)
            for word in reversed(preceding_words)
        )
        context_vote = next(filter(None, cue_votes), 0)
        return self.form(value), self.digits(value), self.gazetteer(value), context_vote


_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_NUMBER_START = r"(?<![\w+]|[0-9][ ./-])"
_NUMBER_END = r"(?!\w|[ ./-][0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+(?:-\p{Lu}\p{Ll}{1,24}+)?\b"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
_MONTH = f"(?i:{'|'.join(sorted(MONTHS))})"

KINDS = {
    "email": PiiKind(
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}",
        _word_set("contact correo courriel email kontakt mail reach write"),
        form=_regex_labeler(
            yes=rf".+{_DOT}\p{{L}}{{2,}}", no=rf".+{_DOT}(?:[0-9]+|gif|jpg|png)"
        ),
        gazetteer=_gazetteer_labeler(MAIL_WORDS, ROLE_MAILBOXES),
        hint=r"[@\])]",
    ),
    "ip": PiiKind(
        r"(?<![\w.:])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
        r"|[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7})(?!\w|[.:]\w)",
        _word_set("address client connected host ip ipv login"),
        form=_regex_labeler(
            yes=r"[0-9.]{10,}|\w{4}:.{6,}", no=r"[0-9]{1,2}(?::[0-9]{2})+"
        ),
        digits=_validator_labeler(_is_network_address, proves=False),
        gazetteer=lambda value: -value.startswith(LOCAL_NETWORKS),
        hint="[0-9:]",
    ),
    "card": PiiKind(
        r"(?<![\w+]|[0-9]\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ ./-][0-9]{4,6}){2,3})\b",
        _word_set(
            "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
        ),
        form=_regex_labeler(yes=r"[0-9]{4}(?:\D[0-9]{4}){3}", no=r"([0-9])(?:\D?\1)+"),
        digits=_validator_labeler(is_card_number, proves=True),
        gazetteer=_validator_labeler(
            lambda value: value.startswith(CARD_PREFIXES), proves=True
        ),
    ),
    "phone": PiiKind(
        rf"{_NUMBER_START}(?:\([0-9]{{2,5}}\) ?)?[0-9](?:[ ./-]?[0-9]){{6,12}}{_NUMBER_END}",
        _word_set(
            "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
        ),
        form=_regex_labeler(
            yes=r"\(.+|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}",
            no=rf"(?:{_DATE}).*|[0-9]{{4}}-[0-9]{{4}}|[0-9]+\.[0-9]+|.+[ .]000",
        ),
        digits=_validator_labeler(is_phone_number, proves=False),
        gazetteer=lambda value: -extract_digits(value).startswith(TOLL_FREE_PREFIXES),
    ),
    "account": PiiKind(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _word_set("account compte cuenta iban konto transfer wire"),
        form=_regex_labeler(no=".{,14}"),
        digits=_validator_labeler(_is_iban, proves=True),
        gazetteer=lambda value: int(value.startswith(IBAN_COUNTRIES)),
    ),
    "identity": PiiKind(
        rf"{_NUMBER_START}[0-9]{{3}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_NUMBER_END}",
        _word_set("passport security social ssn taxpayer"),
        form=_regex_labeler(yes=".+-.+"),
        digits=_validator_labeler(_is_social_security_number, proves=False),
    ),
    "secret": PiiKind(
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]++(?!\w)",
        _word_set("apikey bearer contraseña key password passwort secret token"),
        form=_regex_labeler(
            yes=r"(?=.*?[A-Z])(?=.*?[a-z])[A-Za-z0-9]{32,}+",
            no=r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?:(?:[a-z]++|[0-9]++)[_-]){3}.*",
        ),
        gazetteer=lambda value: int(value.startswith(KEY_PREFIXES)),
    ),
    "birth": PiiKind(
        rf"\b(?:{_DATE}|[0-9]{{1,2}} {_MONTH} [0-9]{{4}}|{_MONTH} [0-9]{{1,2}}, [0-9]{{4}})\b",
        _word_set(
            "birth birthday born dob geboren geburtsdatum nacida nacido naissance née"
        ),
        digits=_validator_labeler(
            lambda value: bool(regex.search(r"\b(19|20)[0-9]{2}", value)), proves=False
        ),
    ),
    "address": PiiKind(
        rf"{_NUMBER_START}[0-9]{{1,5}},?(?: (?:avenue|boulevard|chemin|rue)(?: d[eu]s?| la){{,2}})?"
        rf"(?: {_CAPITALISED}){{1,3}}"
        rf"|\b(?:(?:Avenida|Calle|Paseo|Plaza)(?: {_CAPITALISED}){{1,3}},?"
        rf"|\p{{Lu}}\p{{Ll}}{{2,24}}(?:allee|gasse|platz|straße|strasse|weg)) [0-9]{{1,4}}\b",
        _word_set("address adresse dirección habite lives resides ship vive wohnt"),
        form=_regex_labeler(yes=r"\D+[0-9]+", no=r"[0-9]+,? \w+"),
        gazetteer=_gazetteer_labeler(STREET_WORDS, MONTHS),
    ),
    "name": PiiKind(
        rf"\b(?=\p{{Lu}})(?!(?:Dear|Dr|Frau|Hello|Herr|Madame|Monsieur|Mrs?|Ms|Señora?)\b)"
        rf"{_CAPITALISED}(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}",
        _word_set(
            "dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed"
        ),
        form=_regex_labeler(
            yes=r"\S+ \p{Lu}\. \S+", no=r".*\b(\w+) \1\b.*|(?:.+ )?\w\w(?: .+)?"
        ),
        gazetteer=_gazetteer_labeler(GIVEN_NAMES, NON_PERSON_WORDS),
        hint=" ",
    ),
}
_CANDIDATE_PATTERNS = {
    name: regex.compile(kind.pattern) for name, kind in KINDS.items()
}
_HINT_PATTERNS = {kind.hint: regex.compile(kind.hint) for kind in KINDS.values()}


class Candidate(NamedTuple):
    """A candidate span with its labeler `votes` and classifier features (`traits`)."""

    kind: str
    start: int
    end: int
    votes: tuple[int, ...]
    traits: tuple[str, ...]


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all candidates in `text`, grouped by kind. Candidates of different kinds may overlap."""
    hint_matches = {
        hint: pattern.search(text) for hint, pattern in _HINT_PATTERNS.items()
    }
    for name, kind in KINDS.items():
        if not hint_matches[kind.hint]:
            continue
        for match in _CANDIDATE_PATTERNS[name].finditer(text):
            start, end = match.span()
            left_context = text[max(0, start - _CONTEXT_CHARS) : start]
            preceding_words = _WORD.findall(left_context.lower())[-_CONTEXT_WORDS:]
            features = _extract_features(
                match[0],
                left_context,
                preceding_words,
                text[end : end + _CONTEXT_CHARS],
            )
            yield Candidate(
                name, start, end, kind.votes(match[0], preceding_words), features
            )


def _extract_features(
    value: str, left_context: str, preceding_words: list[str], right_context: str
) -> tuple[str, ...]:
    shape = value
    next_word = _WORD.search(right_context.lower())
    for pattern, placeholder in _SHAPES:
        shape = pattern.sub(placeholder, shape)
    return (
        f"shape {shape if len(shape) <= _CONTEXT_CHARS else 'long'}",
        f"length {len(value) // 4}",
        f"begins {value[:2]}",
        f"sign {_WORD.sub('', left_context[-3:])}",
        f"after {next_word and next_word[0]}",
        *(f"before {word}" for word in preceding_words),
    )
