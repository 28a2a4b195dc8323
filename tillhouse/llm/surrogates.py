"""Format-preserving surrogate values for PII, derived deterministically from a secret key."""

import hmac
import unicodedata
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits

from tillhouse.llm.entities import GIVEN_NAMES, NAME_POOLS, iban_checksum

# Consonants and vowels for generated names, by Unicode script. The first vowel is the suffix for female given names.
LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιο"),
}
# Lengthen a variable-length surrogate after this many collisions, since its value space is probably nearly exhausted.
_TRIES_PER_LENGTH = 3
_OCTETS_BY_WIDTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


def _get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _get_replacement_alphabet(character: str, is_hex: bool) -> str:
    """Return candidate replacements with the same script and case. Punctuation maps to itself."""
    for alphabet in (
        digits,
        *(("abcdef", "ABCDEF") if is_hex else (ascii_lowercase, ascii_uppercase)),
    ):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    char_class = unicodedata.category(character), _get_unicode_script(character)
    return "".join(
        other
        for other in block
        if (unicodedata.category(other), _get_unicode_script(other)) == char_class
    )


def _randomize_characters(value: str, rng: Random) -> str:
    is_hex = len(value) >= 8 and set(value) <= set(hexdigits + ":-")
    return "".join(
        rng.choice(_get_replacement_alphabet(character, is_hex)) for character in value
    )


def luhn_checksum(number: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 for a valid number."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
    )


def _generate_name(entity_type: str, value: str, rng: Random, extra_length: int) -> str:
    consonants, vowels = LETTERS_BY_SCRIPT.get(
        _get_unicode_script(value[0]), LETTERS_BY_SCRIPT["LATIN"]
    )
    syllables = [
        rng.choice(consonants) + rng.choice(vowels)
        for _ in range(2 + (len(value) > 6) + extra_length)
    ]
    return (
        "".join(syllables)
        + rng.choice(consonants)
        + (vowels[0] if entity_type == "female_name" else "")
    )


def _make_keyed_rng(key: bytes, *seed_parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, seed_parts)).encode(), "sha256"))


def generate_surrogate(key: bytes, entity_type: str, value: str, attempt: int) -> str:
    """Generate a surrogate for an entity in normalized form. Increment ``attempt`` to retry after a collision.

    Listed given names are permuted within their gender and script, so they never collide. Card numbers keep their
    network digit and IBANs their country code; both pass checksum validation if and only if the original did.
    Email addresses keep their top-level domain, and addresses with the same domain get the same surrogate domain.
    """
    rng = _make_keyed_rng(key, entity_type, value, attempt)
    extra_length = attempt // _TRIES_PER_LENGTH
    if entity_type == "listed_name":
        name_pool = [name.lower() for name in GIVEN_NAMES[NAME_POOLS[value]]]
        _make_keyed_rng(key, *NAME_POOLS[value]).shuffle(name_pool)
        return name_pool[name_pool.index(value) - 1]
    if entity_type.endswith("name"):
        return _generate_name(entity_type, value, rng, extra_length)
    if entity_type == "email":
        user, _, domain = value.rpartition("@")
        name, _, tld = domain.rpartition(".")
        return f"{_randomize_characters(user + 'x' * extra_length, rng)}@{_randomize_characters(name, _make_keyed_rng(key, 'domain', domain))}.{tld}"
    if entity_type == "ipv4":
        octet_ranges = (
            range(1, 255) if extra_length else _OCTETS_BY_WIDTH[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(rng.choice(octet_range)) for octet_range in octet_ranges)
    if entity_type == "card":
        payload = value[0] + _randomize_characters(value[1:-1], rng)
        return payload + str((luhn_checksum(value) - luhn_checksum(payload + "0")) % 10)
    if entity_type == "iban":
        country = value[:2]
        account = _randomize_characters(value[4:], rng)
        return f"{country}{98 - iban_checksum(f'{country}00{account}'):02d}{account}"
    return _randomize_characters(value + "0" * extra_length, rng)


def match_original_format(original: str, entity_type: str, surrogate: str) -> str:
    """Apply the separators and letter case of the original mention to the surrogate."""
    if entity_type in ("card", "iban", "phone", "ssn"):
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in original
        ) + "".join(surrogate_chars)
    if entity_type == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if original[0].isupper() else surrogate
