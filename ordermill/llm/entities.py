"""Supported PII entity types, defined by Java regular expressions and name lists."""

from dataclasses import dataclass


@dataclass(frozen=True)
class EntityType:
    """Patterns for one PII type: a ``lead`` prefix that is kept and a ``value`` that is replaced.

    A mention is identified by its normalized value: lowercased, with the ``cosmetic`` characters
    removed. Whatever ``head`` and ``tail`` match at the ends of the normalized value, and ``inner``
    matches between them, is part of the format and is preserved.
    """

    name: str
    value: str
    lead: str = ""
    cosmetic: str = ""
    head: str = ""
    inner: str = ""
    tail: str = ""


WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}"
NAME_WORD = r"(?:Ma?c|O['’])?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
# Particles used in person and street names.
_NAME_PARTICLE = "(?:von|van|der|den|de|del|della|des|di|da|dos|du|la|le|bin|ibn)"
_HOUSE_NUMBER = r"\d{1,5}[A-Za-z]?"
_STREET_NAME = rf"(?:{_NAME_PARTICLE} ){{0,2}}{NAME_WORD}(?: {NAME_WORD}){{0,2}}"
# Street types in English, French, Spanish and German.
_STREET_TYPE_EN = "(?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Terrace)"
_STREET_TYPE_FR = "(?i:rue|avenue|boulevard|allée|impasse|chemin|quai)"
_STREET_TYPE_ES = "(?i:calle|avenida|plaza|paseo)"
_STREET_TYPE_DE = r"(?i:straße|strasse|str\.|gasse|allee)"
# Most words are lowercase and followed by another word. Of those, only a street type can start a
# mention, so the entity patterns can be skipped for the rest.
NOT_PLAIN_WORD = rf"(?!(?!{_STREET_TYPE_ES})\p{{Ll}}++,? \p{{L}})"

# If several types match at the same position, the first one listed takes precedence.
ENTITY_TYPES = (
    EntityType(
        "email",
        rf"[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}._%+-]{{0,255}}+@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{L}}{{2,24}}",
        tail=r"\.\p{L}+",
    ),
    EntityType(
        "secret",
        r"(?=[\w+/=-]{0,15}\d|[\w+/=-]{16})[\w+/=-]{8,}+(?:\.[\w+/=-]{8,}+){0,4}",
        lead=r"""(?:(?i:token|secret|passw(?:or)?d|api[_-]?key)["']? {0,3}[:=] {0,3}["']?"""
        r"|Bearer )",
    ),
    EntityType(
        "access_key",
        r"AKIA[A-Z0-9]{16}|(?:gh[pousr]_|sk-)[A-Za-z0-9]{20,}+|(?:xox[abprs]-|AIza)[\w-]{20,}+"
        r"|eyJ[\w-]{8,1000}+(?:\.[\w-]{8,}+){2}",
        head="akia|gh._|sk-|xox.-|aiza|eyj",
    ),
    EntityType("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityType(
        "ipv6",
        rf"(?=[0-9A-Fa-f]{{4}}:)(?:(?:{_HEXTET}:){{7}}|(?:{_HEXTET}:){{1,6}}:(?:{_HEXTET}:){{0,5}})"
        + _HEXTET,
    ),
    EntityType(
        "mac_address",
        r"[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}(?<![\d-]{17})",
        cosmetic=":-",
    ),
    EntityType(
        "card",
        r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        cosmetic=" -",
        head=r"\d",
    ),
    EntityType("social_security", r"\d{3}-\d{2}-\d{4}"),
    EntityType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){7,14}(?!\.\d)",
        cosmetic=" .()-",
        head=r"\+(?:1|7|\d\d)|0",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
        cosmetic=" ",
        head="[a-z]{2}",
    ),
    EntityType(
        "street_address",
        rf"{_HOUSE_NUMBER}(?: {_STREET_NAME} {_STREET_TYPE_EN}|,? {_STREET_TYPE_FR} {_STREET_NAME})"
        rf"|(?:{_STREET_TYPE_ES} {_STREET_NAME},?|\p{{Lu}}[\p{{L}}-]{{1,40}}?(?:er )?{_STREET_TYPE_DE}) {_HOUSE_NUMBER}",
        head=f"{_STREET_TYPE_ES} (?:{_NAME_PARTICLE} )*",
        inner=f" {_STREET_TYPE_FR} (?:{_NAME_PARTICLE} )*|(?:er )?{_STREET_TYPE_DE} ",
        tail=f" (?i:{_STREET_TYPE_EN})",
    ),
)

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma
        Hannah Isabel Jane Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Sarah
        Sophie Susan""",
    (
        "latin",
        "male",
    ): """Andreas Antonio Carlos Charles Daniel David François Hans James Javier
        John José Juan Jürgen Klaus Louis Luis Michael Paul Peter Pierre Richard Robert Thomas
        William""",
    ("cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("greek", "female"): "Βασιλική Ελένη Κατερίνα Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
# Honorifics in English, German, French and Spanish.
TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra)\.? "
_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
# Self-introduction phrases in English, German, French, Spanish and Russian.
_INTRODUCTION_PHRASES = (
    "my name is|mein Name ist|ich heiße|je m['’]appelle|me llamo|меня зовут".split("|")
)
_INTRODUCTION_PATTERN = "|".join(
    f"[{phrase[0]}{phrase[0].upper()}]{phrase[1:]} " for phrase in _INTRODUCTION_PHRASES
)
_FIRST_LETTER = (
    rf"[\p{{Lu}}{''.join(sorted({phrase[0] for phrase in _INTRODUCTION_PHRASES}))}]"
)
_INITIALS_OR_PARTICLES = rf"(?:\p{{Lu}}\. ?|{_NAME_PARTICLE} ){{0,3}}+"
# Captures a person's name in group 1. The name either follows a title or an introduction, or is a
# known given name followed by another name word.
PERSON_PATTERN = (
    rf"(?={_FIRST_LETTER}){WORD_START}(?:(?:{_INTRODUCTION_PATTERN})(?:{TITLE}){{0,3}}+"
    rf"|(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.? {_INITIALS_OR_PARTICLES}\p{{Lu}})"
    rf"(?:(?:{TITLE}){{1,3}}+|(?=(?:{_GIVEN_NAME_PATTERN}) )))"
    rf"{_INITIALS_OR_PARTICLES}({NAME_WORD}(?: {_INITIALS_OR_PARTICLES}{NAME_WORD}){{0,2}})"
    + WORD_END
)
GIVEN_NAME = EntityType("given_name", _GIVEN_NAME_PATTERN)
# The tail matches gendered family name suffixes.
FAMILY_NAME = EntityType(
    "family_name",
    NAME_WORD,
    tail="(?<=..)(?:[оеё]ва?|ина?|ский|ская|sk[ai]|ová|[οηα]ς|ου)",
)

# Replacement alphabets by character class. Each character uses the first class it matches.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
