"""Replacing personal data by keyed surrogates of the same kind, with built-in functions only.

A surrogate has the format, script and letter case of what it replaces, a given name keeps its
gender, and check digits stay as valid as they were. An entity gets one surrogate throughout the
corpus, however it is spelt, and no two entities share one. One scan finds the mentions; only those,
and the documents that have any, are shuffled.
"""

import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.masking import derive_key, derive_secret_from_rows
from ordermill.llm import entities
from ordermill.llm.entities import FAMILY_NAME, GIVEN_NAME, ENTITY_TYPES, EntityType
from ordermill.llm.frames import ROW_COLUMN, pack_columns, stored, unpack_columns
from ordermill.llm.text import let, matches, null_to_empty
from ordermill.operators.columns import with_column_evaluated_once
from ordermill.operators.joins import lookup_join, union_all

_ENTITY_KEY = ["kind", "identity"]
_ALL_ENTITY_TYPES = (*ENTITY_TYPES, GIVEN_NAME, FAMILY_NAME)
_ANY_ENTITY_PATTERN = "|".join(f"{kind.lead}(?:{kind.value})" for kind in ENTITY_TYPES)
_FORMAT_PRESERVING_ATTEMPTS = 4
_MAX_ATTEMPTS = 64


def replace_personal_data(documents: DataFrame, secret: str | None = None) -> DataFrame:
    """Rewrite each ``text``, and add ``replaced``: the ``kind`` and ``surrogate`` of each mention.

    Found are the ``entities.KINDS``, and names after a title, an introduction or a known given
    name, together with every other use of their words in the same document. Initials and particles
    stay. The result holds no original value; the intermediate tables in the shared folder do.

    With the same ``secret``, an entity gets the same surrogate in every run in which that is free.
    Without one, the key is a digest of all entities of the corpus: repeatable, but only as secret
    as the corpus is hard to guess.

    A surrogate is never a value found in the corpus, except that given names are exchanged for each
    other. Where a format has no room left, surrogates become longer. Texts without mentions, null
    ones included, stay as they are. Each row is rewritten by itself, whatever its id.
    """
    rows = stored(_with_mentions(documents))
    found = rows.filter(F.col("has_mentions"))
    mentions = found.select(
        "number", F.posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.select("number", "place", "mention.*")
    originals = stored(mentions.select(*_ENTITY_KEY).distinct())
    key = derive_key(secret or derive_secret_from_rows(originals), "surrogates").hex()

    replacement = F.struct(
        "place", "lead", "kind", _format_surrogate().alias("surrogate")
    )
    replacements = (
        lookup_join(mentions, _assign_surrogates(originals, key), _ENTITY_KEY)
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(replacement)).alias("replacements"))
    )
    text = F.col(ROW_COLUMN)["text"]
    parts = F.zip_with(
        F.split(text, _build_mention_pattern(F.col("names"))),
        "replacements",
        lambda gap, new: F.concat_ws("", gap, new["lead"], new["surrogate"]),
    )
    changed = found.join(replacements.hint("shuffle_hash"), "number").select(
        ROW_COLUMN,
        F.array_join(parts, "").alias("text"),
        F.transform("replacements", lambda new: new.dropFields("place", "lead")).alias(
            "replaced"
        ),
    )
    nothing = F.array().cast(changed.schema["replaced"].dataType.simpleString())
    unchanged = rows.filter(~F.col("has_mentions")).select(ROW_COLUMN, text, nothing)
    return unpack_columns(changed.union(unchanged), "text", "replaced")


def _with_mentions(documents: DataFrame) -> DataFrame:
    """Each row with its ``number``, the ``names`` of its people, and its ``mentions`` in order."""
    people = F.regexp_extract_all("text", F.lit(entities.PERSON_PATTERN), 1)
    names = F.array_distinct(matches(F.array_join(people, " "), entities.NAME_WORD))
    found = F.regexp_extract_all("text", _build_mention_pattern(F.col("names")), 0)
    rows = pack_columns(documents, text=null_to_empty("text"))
    # In reverse order, a double name is tried before its first part.
    rows = with_column_evaluated_once(rows, "names", F.sort_array(names, asc=False))
    rows = with_column_evaluated_once(rows, "found", found)
    return rows.select(
        ROW_COLUMN,
        F.monotonically_increasing_id().alias("number"),
        "names",
        (F.size("found") > 0).alias("has_mentions"),
        F.transform("found", _parse_mention).alias("mentions"),
    )


def _build_mention_pattern(names: Column) -> Column:
    choices = F.concat_ws("|", F.lit(_ANY_ENTITY_PATTERN), names)
    start = entities.WORD_START + entities.NOT_PLAIN_WORD
    return F.concat(F.lit(f"{start}(?:"), choices, F.lit(f"){entities.WORD_END}"))


def _parse_mention(match: Column) -> Column:
    """The ``kind``, ``lead``, ``value`` and ``identity`` of a match of the pattern."""

    def parsed(kind: EntityType) -> Column:
        lead = F.regexp_extract(match, f"^{kind.lead}", 0) if kind.lead else F.lit("")
        value = F.substr(match, F.length(lead) + 1)
        identity = F.translate(F.lower(value), kind.cosmetic, "")
        fields = {
            "kind": F.lit(kind.name),
            "lead": lead,
            "value": value,
            "identity": identity,
        }
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    tests = [
        (match.rlike(rf"^{kind.lead}(?:{kind.value})\z"), kind)
        for kind in _ALL_ENTITY_TYPES[:-1]
    ]
    return F.coalesce(
        *[F.when(fits, parsed(kind)) for fits, kind in tests], parsed(FAMILY_NAME)
    )


def _assign_surrogates(originals: DataFrame, key: str) -> DataFrame:
    """The ``surrogate`` of each entity.

    All entities that still wait draw one. It is granted unless it is an original, was granted
    before, or is drawn by an entity that sorts earlier; the others draw again.
    """
    is_given = F.col("kind") == GIVEN_NAME.name
    granted = [
        originals.filter(is_given).withColumn("surrogate", _surrogate_given_name(key))
    ]
    waiting = originals.filter(~is_given)
    for attempt in range(_MAX_ATTEMPTS):
        taken = [
            originals.toDF("kind", "surrogate"),
            *[each.drop("identity") for each in granted],
        ]
        claims = union_all([_with_candidate_surrogate(waiting, key, attempt), *taken])
        outcome = stored(
            claims.groupBy("kind", "surrogate")
            .agg(
                F.every(F.col("identity").isNotNull()).alias("is_free"),
                F.sort_array(F.collect_list("identity")).alias("claimants"),
            )
            .select(
                "kind",
                "surrogate",
                "is_free",
                F.posexplode("claimants").alias("rank", "identity"),
            )
        )
        wins = F.col("is_free") & (F.col("rank") == 0)
        granted.append(outcome.filter(wins).select(*_ENTITY_KEY, "surrogate"))
        waiting = outcome.filter(~wins).select(*_ENTITY_KEY)
        if waiting.isEmpty():
            return union_all(granted)
    raise RuntimeError(
        "The corpus holds nearly every value of a kind, and leaves no surrogates."
    )


def _surrogate_given_name(key: str) -> Column:
    """Each name becomes the next in a keyed circle of the names of its script and gender."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        circle = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{other}" for name, other in zip(circle, circle[1:] + circle[:1])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))[F.col("identity")]


def _with_candidate_surrogate(waiting: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add a ``surrogate`` in the format of each ``identity``."""
    extra = max(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    form = _lookup_type_attribute(
        lambda kind: rf"^((?:{kind.head})?)(.*?)((?:{kind.tail})?)\z"
    )
    head, middle, tail = (
        F.regexp_extract_all("identity", form, group)[0] for group in (1, 2, 3)
    )
    kind, plain = F.col("kind"), F.col("plain")
    looks_hex = F.col("identity").rlike(r"^(?=.*[\d:])[0-9a-f:-]+\z")
    rows = waiting.withColumns(
        {
            "seed": F.sha2(
                F.concat_ws(" ", F.lit(f"{key} {attempt}"), *_ENTITY_KEY), 256
            ),
            "is_hex": looks_hex | (kind == "mac_address"),
            "middle": F.concat(middle, F.repeat(F.right(middle, F.lit(2)), extra)),
        }
    )
    scrambled = F.array_join(
        F.transform(_split_characters("middle"), _surrogate_character), ""
    )
    inner = F.regexp_extract_all(
        "middle", _lookup_type_attribute(lambda kind: kind.inner), 0
    )
    kept = null_to_empty(F.get(inner, 0))
    scrambled = F.overlay(scrambled, kept, F.position(kept, F.col("middle")))
    rows = with_column_evaluated_once(rows, "plain", F.concat(head, scrambled, tail))
    surrogate = (
        F.when(kind == "ipv4", _surrogate_ip_address(any_width=extra > 0))
        .when(kind == "card", _with_luhn_digit(plain, like=F.col("identity")))
        .when(kind == "iban", _with_iban_check_digits(plain, like=F.col("identity")))
        .otherwise(plain)
    )
    return rows.select(*_ENTITY_KEY, surrogate.alias("surrogate"))


def _lookup_type_attribute(attribute: Callable[[EntityType], str]) -> Column:
    entries = [
        F.lit(each)
        for kind in _ALL_ENTITY_TYPES
        for each in (kind.name, attribute(kind))
    ]
    return F.create_map(*entries)[F.col("kind")]


def _split_characters(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _random_below(limit: Column, place: Column) -> Column:
    return F.pmod(F.xxhash64("seed", place), limit).cast("int")


def _surrogate_character(character: Column, place: Column) -> Column:
    alphabet = F.when(F.col("is_hex") & character.between("a", "f"), "abcdef")
    for members, letters in entities.ALPHABETS.items():
        alphabet = alphabet.when(character.rlike(members), letters)
    return let(
        alphabet.otherwise(character),
        lambda letters: letters.substr(
            _random_below(F.length(letters), place) + 1, F.lit(1)
        ),
    )


def _surrogate_ip_address(any_width: bool) -> Column:
    def octet(old: Column, place: Column) -> Column:
        if any_width:
            return _random_below(F.lit(256), place)
        limits = F.lit([0, 10, 100, 256])
        low = limits[F.length(old) - 1]
        high = limits[F.length(old)]
        return low + _random_below(high - low, place)

    return F.array_join(
        F.transform(F.split("identity", r"\."), octet).cast("array<string>"), "."
    )


def _with_luhn_digit(number: Column, like: Column) -> Column:
    """``number`` with its last digit chosen to give it the Luhn remainder of ``like``."""

    def luhn_sum(digits: Column) -> Column:
        doubled = F.transform(
            _split_characters(F.reverse(digits)),
            lambda each, at: each.cast("int") * (1 + at % 2),
        )
        return F.aggregate(
            doubled,
            F.lit(0),
            lambda total, each: total + each - 9 * (each > 9).cast("int"),
        )

    body = F.left(number, F.length(number) - 1)
    last = F.pmod(luhn_sum(like) - luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))
    return F.concat(body, last.cast("string"))


def _with_iban_check_digits(number: Column, like: Column) -> Column:
    """``number`` with check digits that give it the remainder of ``like`` modulo 97."""

    def remainder(iban: Column) -> Column:
        rotated = _split_characters(
            F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
        )
        values = F.transform(rotated, lambda each: F.conv(each, 36, 10).cast("int"))
        return F.aggregate(
            values,
            F.lit(0),
            lambda rest, each: (rest * F.when(each > 9, 100).otherwise(10) + each) % 97,
        )

    digits = (
        F.pmod(
            remainder(like) - remainder(F.overlay(number, F.lit("02"), 3)), F.lit(97)
        )
        + 2
    )
    return F.overlay(number, F.lpad(digits.cast("string"), 2, "0"), 3)


def _format_surrogate() -> Column:
    """The entity's ``surrogate`` with the separators and letter case of the mention's ``value``."""
    cosmetic = _lookup_type_attribute(lambda kind: kind.cosmetic)

    def spelt(letters: Column) -> Column:
        def character(old: Column, place: Column) -> Column:
            before = F.call_function(
                "translate", F.left("value", place), cosmetic, F.lit("")
            )
            new = F.get(
                letters, F.when(cosmetic == "", place).otherwise(F.length(before))
            )
            cased = F.when(old != F.lower(old), F.upper(new)).otherwise(new)
            return F.when(cosmetic.contains(old), old).otherwise(cased)

        return F.array_join(F.transform(_split_characters("value"), character), "")

    used = F.length(F.call_function("translate", F.col("value"), cosmetic, F.lit("")))
    return F.concat(
        let(_split_characters("surrogate"), spelt), F.substr("surrogate", used + 1)
    )
