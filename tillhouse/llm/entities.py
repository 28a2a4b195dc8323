"""PII detection: find addresses, identifiers and secrets by pattern, and person names by context cues."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from tillhouse.llm.quality import STOP_WORDS

# Common given names, by gender and script.
GIVEN_NAMES = {
    (
        "female",
        "LATIN",
    ): """Alice Amanda Ana Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily
        Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucia Maria Marie Mary Monika Olivia
        Patricia Petra Priya Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "male",
        "LATIN",
    ): """Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Diego François George Hans Jacques
        James Javier John José Joseph Juan Klaus Louis Luis Manuel Matthew Michael Miguel Nicolas Pablo Paul Pedro
        Peter Pierre Rahul Richard Robert Stefan Thomas William""".split(),
    (
        "female",
        "CYRILLIC",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "male",
        "CYRILLIC",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("female", "GREEK"): "Αγγελική Βασιλική Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("male", "GREEK"): "Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος Χρήστος".split(),
}
# Honorifics, by the gender they indicate.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа Κυρία".split(),
    "male": "Herr Herrn Monsieur Mr Señor Sr Господин Κύριος".split(),
    "unknown": "Dr Prof".split(),
}
# Gendered surname suffixes. The suffix is preserved and only the stem is replaced.
SURNAME_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης η".split()

NAME_POOLS = {
    name.lower(): pool for pool, names in GIVEN_NAMES.items() for name in names
}
_TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_NAME_CUES = {
    *_TITLE_GENDERS,
    *(name for names in GIVEN_NAMES.values() for name in names),
}
_NAME_STOP_WORDS = {
    *(word for words in STOP_WORDS.values() for word in words),
    *map(str.lower, _TITLE_GENDERS),
}

_CAPITAL = f"[{''.join(c for c in map(chr, range(0x530)) if c.isupper())}]"
_CAPITALISED = re.compile(
    rf"{_CAPITAL}(?<!\w.)(?:['’](?={_CAPITAL}))?[^\W\d_]++(?:-{_CAPITAL}[^\W\d_]++)*+(?!\w)"
)
_AFTER_TITLE = re.compile(r"\.? ")
_WITHIN_NAME = re.compile(rf" (?:{_CAPITAL}\. |(?:de|del|van|von) )?")
_INTRODUCTION = re.compile(
    r" (?:(?<=[Mm]y )name is|(?<=[Mm]ein )Name ist|(?<=[Ii]ch )heiße|m['’]appelle|llamo) "
)
_STEM = re.compile(rf"(.{{3,}}?)(?:{'|'.join(SURNAME_ENDINGS)})|(.+)", re.IGNORECASE)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTETS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
_EMAIL = re.compile(
    r"(?<![\w.%+-])[.%+-]*+(?P<email>\w[\w.%+-]*+@(?:[\w-]++\.)+[^\W\d_]{2,}+)"
)
# To avoid false positives on prose and variable names, a value must be quoted, follow a bare "=" or contain a digit.
_SECRET = re.compile(
    r"""(?<![^\W_])(?:
        (?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?
            (?:[ ]?[:=][ ]?["']|=|[ ]?[:=][ ]?(?=[\w+/~-]*\d))(?P<assigned>[\w+/~-]{8,}+(?:\.[\w+/~-]++)*+)
        | (?<![_-])(?:AKIA(?=[A-Z0-9]{16}\b)|gh[opsu]_|xox[abp]-|sk-(?=[\w-]*\d))(?P<prefixed>[\w-]{16,}+)
        | (?<![_-])eyJ(?P<web_token>[\w-]{8,}+\.[\w-]{8,}+\.[\w-]++)
        | Bearer[ ](?!eyJ)(?=[\w+/~-]*\d)(?P<bearer>[\w+/~-]{16,}+(?:\.[\w+/~-]++)*+)
        | BEGIN[ ](?:[A-Z]++[ ])?PRIVATE[ ]KEY-----\s++(?P<key>(?:[\w+/]{60,}+\s++)*[\w+/]++)
    )""",
    re.VERBOSE | re.ASCII,
)
_SECRET_MARKERS = ("=", ":", "_", "AKIA", "xox", "sk-", "eyJ", "Bearer ", "KEY-")
_URL_PASSWORD = re.compile(r"://[^\s/:@]*+:(?=[^\s/@]*?[^\W_])(?P<password>[^\s/@]++)@")
_NUMERIC_IDENTIFIER = re.compile(
    rf"""(?<![^\W_])(?<!\d\.)(?:
        (?P<iban>[A-Z]{{2}}\d\d(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?)
        | (?P<card>\d{{4}}(?:[ -]?\d{{4}}){{3}}|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}})
        | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
        | (?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})
        | (?P<ipv6>{_HEXTETS}{{7}}|{_HEXTETS}{{1,5}}::{_HEXTETS}{{0,5}})
        | (?:\+?1[ .-]?)?(?P<phone_american>(?:\(\d{{3}}\)[ ]?\d{{3}}[ .-]|\d{{3}}[ .-]\d{{3}}[.-])\d{{4}})
        | (?P<phone_french>0[1-9](?:[ .]\d\d){{4}})
        | (?i:tel|tél|telefon|téléphone|phone|mobile|fax)\.?:?[ ](?P<phone_national>\(?0(?:\)?[ ./-]?\d){{6,12}})
        | \+(?:\d{{1,3}}[ .-]|[17]|\d\d)(?P<phone>\(?\d(?:\)?[ .-]?\d){{6,12}})
    )(?!\w|\.\d)""",
    re.VERBOSE | re.ASCII,
)
_PROPER_NOUN = rf"{_CAPITAL}[^\W\d_]++"
# Match streets only next to a house number. Only the name is replaced, since the number alone is not identifying.
_STREET = re.compile(
    rf"""\d[ ](?P<english>{_PROPER_NOUN}(?:[ ]{_PROPER_NOUN}){{0,2}}?)[ ](?:Street|Road|Avenue|Lane|Boulevard)\b
    | \d,?[ ](?:rue|avenue|boulevard)[ ](?:de[ ]la[ ]|des?[ ]|du[ ])?(?P<french>{_PROPER_NOUN}(?:[ -]{_PROPER_NOUN}){{0,2}})
    | \b(?:Calle|Avenida)[ ](?:del?[ ])?(?P<spanish>{_PROPER_NOUN}(?:[ ]{_PROPER_NOUN}){{0,2}}),?[ ]\d
    | \b(?P<german>{_CAPITAL}[^\W\d_]+?)(?:straße|strasse|gasse|allee)[ ]\d""",
    re.VERBOSE,
)
_STREET_MARKERS = "Street Road venue Lane oulevard rue Calle Avenida straße strasse gasse allee".split()
_LINE_FROM_DIGIT = re.compile(r"[0-9].*")


class Mention(NamedTuple):
    """An entity mention with its ``start`` and ``end`` code point offsets, entity ``kind`` and normalized ``value``."""

    start: int
    end: int
    kind: str
    value: str


def iban_checksum(iban: str) -> int:
    """Compute the mod-97 checksum of an IBAN without spaces. A valid IBAN returns 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    if "@" in text:
        for match in _EMAIL.finditer(text):
            yield Mention(*match.span("email"), "email", match["email"].lower())
        for match in _URL_PASSWORD.finditer(text):
            yield Mention(*match.span("password"), "secret", match["password"])
    if any(marker in text for marker in _SECRET_MARKERS):
        for match in _SECRET.finditer(text):
            yield Mention(
                *match.span(match.lastgroup), "secret", match[match.lastgroup]
            )
    for line_match in _LINE_FROM_DIGIT.finditer(text):
        line_span = text.rfind("\n", 0, line_match.start()) + 1, line_match.end()
        if any(text.find(marker, *line_span) >= 0 for marker in _STREET_MARKERS):
            for match in _STREET.finditer(text, *line_span):
                yield Mention(
                    *match.span(match.lastgroup),
                    "street_name",
                    match[match.lastgroup].lower(),
                )
        for match in _NUMERIC_IDENTIFIER.finditer(text, *line_span):
            kind = match.lastgroup.partition("_")[0]
            value = match[match.lastgroup]
            if kind == "ipv6":
                value = value.lower()
            elif kind != "ipv4":
                value = "".join(filter(str.isalnum, value))
            if kind != "iban" or iban_checksum(value) == 1:
                yield Mention(*match.span(match.lastgroup), kind, value)


def _classify_name_words(
    text: str, words: list[re.Match], intro_ends: set[int]
) -> dict[str, str]:
    """Map each lowercased word that a context cue identifies as a name to its entity kind."""
    kinds = {}
    for i, cue in enumerate(words):
        follows_intro = (
            cue.start() in intro_ends and cue[0].lower() not in _NAME_STOP_WORDS
        )
        if cue[0] not in _NAME_CUES and not follows_intro:
            continue
        gender = "unknown" if follows_intro else _TITLE_GENDERS.get(cue[0])
        name_parts = [] if cue[0] in _TITLE_GENDERS else [cue[0].lower()]
        for prev_word, word in zip(words[i : i + 4], words[i + 1 : i + 4]):
            separator = _WITHIN_NAME if name_parts else _AFTER_TITLE
            if (
                not separator.fullmatch(text, prev_word.end(), word.start())
                or word[0].lower() in _NAME_STOP_WORDS
            ):
                break
            name_parts.append(word[0].lower())
        if len(name_parts) >= (1 if gender else 2):
            for word in name_parts:
                fallback_kind = (
                    "surname"
                    if word == name_parts[-1] or not gender
                    else f"{gender}_name"
                )
                kinds.setdefault(
                    word, "listed_name" if word in NAME_POOLS else fallback_kind
                )
    return kinds


def _stem_surname(surname: str) -> str:
    match = _STEM.fullmatch(surname)
    return match[1] or match[2]


def _find_name_mentions(text: str) -> Iterator[Mention]:
    intro_ends = {match.end() for match in _INTRODUCTION.finditer(text)}
    if not intro_ends and _NAME_CUES.isdisjoint(_CAPITALISED.findall(text)):
        return
    words = list(_CAPITALISED.finditer(text))
    kinds = _classify_name_words(text, words, intro_ends)
    for word in words:
        if kind := kinds.get(word[0].lower()):
            name = _stem_surname(word[0]) if kind == "surname" else word[0]
            yield Mention(word.start(), word.start() + len(name), kind, name.lower())


def find_mentions(text: str) -> list[Mention]:
    """Return the PII mentions in a text in order, resolving overlaps by earliest start and then longest span.

    A name is detected after a title, a listed given name or "my name is", and then matched throughout the text.
    16-digit numbers are treated as card numbers even if the check digit is invalid, to catch mistyped numbers.
    """
    mentions = []
    for mention in sorted(
        [*_find_structured_mentions(text), *_find_name_mentions(text)],
        key=lambda m: (m.start, -m.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions
