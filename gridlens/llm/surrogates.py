"""Personal data and secrets: found by pattern and replaced by keyed surrogates of the same kind.

Everything runs as DataFrame expressions; no Python code sees a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.shared import stored

_MALE = r"Mr|Herr|Monsieur|Señor|господин|г-н"
_FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|госпожа|г-жа"
#: What stays in front of a name or a secret.
_ONE_TITLE = rf"(?:{_MALE}|{_FEMALE}|Dr|Prof)\.? "
_TITLE = rf"(?:{_ONE_TITLE})++"
_LABEL = r'(?i:password|passwd|secret|token|api[_-]?key) ?[=:] ?"?'
_LETTER = r"[\p{L}\p{M}]"
_PARTICLES = r"(?:(?:von|vom|van|zu|zum|zur|der|den|dem|de|del|della|di|da|do|dos|das|du|la|le|el|al|bin|ibn|ben|ter|ten|af|av) )*+"
_INITIALS = rf"\p{{Lu}}\.(?:-?\p{{Lu}}\.)*+|\p{{Lu}}(?= \p{{Lu}}{_LETTER})"
_WORD = rf"\p{{Lu}}(?:['’]\p{{Lu}})?{_LETTER}++(?:['’-]{_LETTER}{{2,}}+)*+"
_NAME = rf"{_PARTICLES}(?!{_ONE_TITLE})(?:{_INITIALS}|{_WORD})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Pattern of each kind, in the order in which they are tried.
PATTERNS = {
    "name": rf"(?<!\p{{L}}){_TITLE}{_NAME}(?: {_NAME})*+",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "labelled secret": rf"(?<!\p{{L}}){_LABEL}[\w/+-]{{8,}}+",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|[0-9a-fA-F]{32,64}+)(?![A-Za-z0-9])",
    "address": rf"(?<!\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "identity number": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
}
PATTERN = "|".join(PATTERNS.values())
#: First digits of payment card numbers.
_CARD_PREFIX = r"^(?:2[2-7]|3[0-9]|4|5[0-8]|6)"
#: Names that are ordinary words, too: they are replaced with a title or beside another name of the text only.
_WORDS_TOO = (
    "april art august baker bill black brown carter chase christian cook day dean drew faith fisher frank gene grace grant gray green "
    "hall hill hope hunter ivy jack jung june joy king klein koch lane lang long march mark mason may miles miller noble page pat penny "
    "pierce price rich robin rose ruby smart stone storm summer sunny taylor violet wade ward white will wood young"
)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace names with a title, e-mail and IP addresses, phone, card and identity numbers, and secrets.

    Returns the rows of ``docs`` with the new text and ``n_replaced``.  Surrogates depend on ``key``
    and the entity alone: the same entity gets the same surrogate in every document, different
    entities get different ones, and none equals an entity of the corpus.  They keep the kind and
    format: punctuation, length and country code of numbers, upper case, the checksum of card
    numbers, and the gender (from the title) and script of names.

    A name is any number of capitalised words, initials and particles after one or more titles.  Its words are
    replaced wherever else they stand capitalised in the same text, with the same surrogates; those that are
    ordinary words, too, only next to another name of the text.  A number is a card's if its prefix and its check
    digit are.

    Texts without personal data, empty ones and nulls stay as they are.  Rows with null or repeated
    ids are handled like others.  A column ``n_replaced`` of the input is overwritten.
    """
    found = F.regexp_extract_all(F.col(text_col), F.lit(PATTERN), F.lit(0))
    mentions = docs.select(
        F.xxhash64(id_col, text_col).alias("row"), F.explode(F.array_distinct(F.flatten(F.transform(found, _entities)))).alias("e")
    ).select("row", "e.*")
    mentions = stored(mentions, "mentions")
    drawn = _surrogates(mentions.select("kind", "value").distinct(), key)
    known = (
        mentions.join(drawn, ["kind", "value"])
        .groupBy("row")
        .agg(F.map_from_entries(F.collect_set(F.struct(_entry(F.col("kind"), F.col("value")), "surrogate"))).alias("known"))
    )
    rows = docs.withColumn("row of text", F.xxhash64(id_col, text_col))
    joined = rows.join(known.select(F.col("row").alias("row of text"), F.col("known").alias("surrogates of text")), "row of text", "left")
    known = F.col("surrogates of text")
    new = F.transform(found, lambda m: _rewritten(m, known))
    named = _names_pattern(known)
    between = F.split(F.col(text_col), PATTERN, -1)
    untitled = F.flatten(F.transform(between, lambda part: F.regexp_extract_all(part, named, F.lit(0))))
    between = F.when(named.isNotNull(), F.transform(between, lambda part: _without_names(part, named, known))).otherwise(between)
    text = F.array_join(F.zip_with(between, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    # Texts without surrogates aren't searched again.
    rewritten = F.when(known.isNotNull(), text).otherwise(F.col(text_col)).alias(text_col)
    return joined.select(
        *[rewritten if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"],
        F.when(known.isNotNull(), F.size(F.filter(found, _is_personal)) + F.when(named.isNotNull(), F.size(untitled)).otherwise(0)).otherwise(0).alias("n_replaced"),
    )


def _is(match: Column, kind: str) -> Column:
    return match.rlike(rf"^(?:{PATTERNS[kind]})$")


def _kept(match: Column) -> Column:
    """The title or label in front of a match; empty for most kinds."""
    return F.regexp_extract(match, rf"^(?:{_TITLE}|{_LABEL})", 0)


def _body(match: Column) -> Column:
    return F.substr(match, F.length(_kept(match)) + 1)


def _kind(match: Column) -> Column:
    kinds = [F.when(_is(match, k), F.lit(k.removeprefix("labelled "))) for k in PATTERNS if k not in ("name", "phone")]
    return F.coalesce(*kinds, F.lit("phone"))


def _gender(match: Column) -> Column:
    has = lambda titles: _kept(match).rlike(rf"(?<!\p{{L}})(?:{titles})\.? ")
    return F.when(has(_FEMALE), "female").when(has(_MALE), "male").otherwise("any")


def _plain(kind: Column, body: Column) -> Column:
    """Spellings of one entity in one form: digits of numbers, lower case of the rest."""
    return F.when(kind.isin("phone", "card", "identity number"), F.regexp_replace(body, r"\D", "")).otherwise(F.lower(body))


def _name_parts(match: Column) -> Column:
    """Words of a name with their kinds: the last one is the surname; particles have no kind."""
    words = F.split(_body(match), " ")
    part = lambda word, i: F.struct(
        F.when(word.rlike(r"^\p{Ll}"), None)
        .when(i < F.size(words) - 1, F.concat(F.lit("given name, "), _gender(match)))
        .otherwise("surname")
        .alias("kind"),
        F.lower(word).alias("value"),
    )
    return F.transform(words, part)


def _names_pattern(known: Column) -> Column:
    """Pattern of the names among the entities of a text, longer ones first; null if there are none."""
    names = F.filter(F.map_keys(known), lambda k: k.rlike(r"^(?:surname|given name, \w+):[^.]{2,}$"))
    names = F.sort_array(F.transform(names, lambda k: F.substring_index(k, ":", -1)), asc=False)
    clear = F.array_except(names, F.split(F.lit(_WORDS_TOO), " "))
    every, never = F.array_join(names, "|"), F.lit("(?!)")
    alone = F.when(F.size(clear) > 0, F.array_join(clear, "|")).otherwise(never)
    beside = F.concat(F.lit("(?:"), every, F.lit(")(?= (?:"), every, F.lit(f")(?!{_LETTER}))|(?<=(?:"), every, F.lit(") )(?:"), every, F.lit(")"))
    pattern = F.concat(F.lit(rf"(?<!{_LETTER})(?=\p{{Lu}})(?iu:"), alone, F.lit("|"), beside, F.lit(rf")(?!{_LETTER})"))
    return F.when(F.size(names) > 0, pattern)


def _without_names(part: Column, named: Column, known: Column) -> Column:
    kinds = ("surname", "given name, female", "given name, male", "given name, any")

    def new(name: Column) -> Column:
        surrogate = F.coalesce(*[F.element_at(known, _entry(F.lit(k), F.lower(name))) for k in kinds])
        return F.when(name == F.upper(name), F.upper(surrogate)).otherwise(F.initcap(surrogate))

    names = F.transform(F.regexp_extract_all(part, named, F.lit(0)), new)
    return F.array_join(F.zip_with(F.split(part, named, -1), F.concat(names, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")


def _entities(match: Column) -> Column:
    kind = _kind(match)
    one = F.array(F.struct(kind.alias("kind"), _plain(kind, _body(match)).alias("value")))
    names = F.filter(_name_parts(match), lambda p: p["kind"].isNotNull())
    return F.when(_is(match, "name"), names).when(_is_personal(match), one).otherwise(F.slice(one, 1, 0))


def _is_personal(match: Column) -> Column:
    """False for long numbers that can't be a card's, such as times in milliseconds."""
    digits = F.regexp_replace(match, r"\D", "")
    return (_kind(match) != "card") | (digits.rlike(_CARD_PREFIX) & F.call_function("luhn_check", digits))


def _entry(kind: Column, value: Column) -> Column:
    return F.concat_ws(":", kind, value)


def _rewritten(match: Column, known: Column) -> Column:
    kind, body = _kind(match), _body(match)
    new = F.element_at(known, _entry(kind, _plain(kind, body)))
    # Digits of numbers go where the old ones stood.
    spots = F.transform(
        F.split(body, ""),
        lambda c, i: F.when(c.rlike(r"\d"), F.substr(new, F.length(F.regexp_replace(F.substr(body, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c),
    )
    plain = (
        F.when(kind.isin("phone", "card", "identity number"), F.array_join(spots, ""))
        .when((body == F.upper(body)) & (body != F.lower(body)), F.upper(new))
        .otherwise(new)
    )
    name = lambda p: F.initcap(F.element_at(known, _entry(p["kind"], p["value"])))
    names = F.transform(
        _name_parts(match),
        lambda p: F.when(p["kind"].isNull(), p["value"])
        .when(p["value"].rlike(r"\.$"), F.concat(F.substr(name(p), F.lit(1), F.lit(1)), F.lit(".")))
        .when(F.length(p["value"]) == 1, F.substr(name(p), F.lit(1), F.lit(1)))
        .otherwise(name(p)),
    )
    return F.coalesce(F.concat(_kept(match), F.when(_is(match, "name"), F.array_join(names, " ")).otherwise(plain)), match)


def _surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each entity: drawn from its keyed hash, and again while it is taken."""
    originals = entities.select("kind", F.col("value").alias("surrogate"), F.lit(0).alias("rank"), F.lit(None).cast("string").alias("value"))
    waiting, done = entities.withColumn("attempt", F.lit(0)), []
    while True:
        drawn = waiting.withColumn("surrogate", _draw(F.col("kind"), F.col("value"), F.col("attempt"), key))
        taken = reduce(
            DataFrame.unionByName,
            [originals, drawn.select("kind", "surrogate", F.lit(1).alias("rank"), "value")]
            + [d.select("kind", "surrogate", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("value")) for d in done],
        )
        first = taken.groupBy("kind", "surrogate").agg(F.min(F.struct("rank", "value")).alias("first")).where("first.rank = 1")
        done.append(stored(first.select("kind", F.col("first.value").alias("value"), "surrogate"), "surrogates"))
        waiting = stored(
            waiting.join(done[-1], ["kind", "value"], "left_anti").withColumn("attempt", F.col("attempt") + 1), "waiting"
        )
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, done)


def _draw(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """A surrogate in plain form from a keyed hash of the entity and the number of earlier draws."""
    hashed = F.sha2(F.concat(F.lit(key), F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 256)), 256)
    byte = lambda i: F.conv(F.substr(hashed, i * 2 % 62 + 1, F.lit(2)), 16, 10).cast("int")
    digits = F.translate(hashed, "abcdef", "012345")
    size = F.length(value)
    like = F.array_join(
        F.transform(
            F.split(value, ""),
            lambda c, i: F.when(c.rlike(r"\d"), F.substr(digits, i % 60 + 1, F.lit(1)))
            .when(c.rlike(r"\p{L}"), F.char(byte(i) % 26 + 97))
            .otherwise(c),
        ),
        "",
    )
    more = F.when(attempt > 0, F.substr(digits, F.lit(1), attempt + 1)).otherwise("")
    user = F.substring_index(like, "@", 1)
    host = F.substr(F.sha2(F.concat(F.lit(key), F.substring_index(value, "@", -1)), 256), F.lit(1), F.lit(8))
    stem = F.concat(F.substr(value, F.lit(1), F.lit(1)), F.substr(digits, F.lit(1), size - 2))
    valid = F.call_function("luhn_check", value)
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(stem, d.cast("string"))) == valid)
    return (
        F.when(kind == "email", F.concat(user, more, F.lit("@mail-"), host, F.lit(".example")))
        .when(kind == "address", F.concat_ws(".", *[(byte(F.lit(i)) % 254 + 1).cast("string") for i in range(4)]))
        .when(kind == "phone", F.concat(F.substr(value, F.lit(1), F.greatest(size - 10, F.lit(0))), F.substr(digits, F.lit(1), F.least(size, F.lit(10)))))
        .when(kind == "card", F.concat(stem, F.element_at(check, 1).cast("string")))
        .when(kind == "identity number", F.substr(digits, F.lit(1), size))
        .when(kind == "secret", F.when(value.rlike("^[0-9a-f]+$"), F.substr(hashed, F.lit(1), size)).otherwise(F.concat(F.regexp_extract(value, "^akia", 0), F.substr(like, F.length(F.regexp_extract(value, "^akia", 0)) + 1))))
        .otherwise(_invented_name(kind, value, attempt, byte))
    )


def _invented_name(kind: Column, value: Column, attempt: Column, byte) -> Column:
    """Syllables in the script of the old name, with an ending that fits the gender."""
    cyrillic = value.rlike(r"\p{IsCyrillic}")

    def syllables(consonants: str, vowels: str) -> Column:
        letter = lambda letters, i: F.substr(F.lit(letters), byte(i) % len(letters) + 1, F.lit(1))
        return F.array_join(
            F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: F.concat(letter(consonants, i), letter(vowels, i + 12))), ""
        )

    ending = lambda female, male, either, surname: (
        F.when(kind.endswith("female"), female).when(kind.endswith("male"), male).when(kind == "surname", surname).otherwise(either)
    )
    latin = F.concat(syllables("bdfgklmnprstvz", "aeiou"), ending("na", "n", "l", "ck"))
    return F.when(cyrillic, F.concat(syllables("бвгдзклмнпрст", "аеиоу"), ending("на", "н", "ль", "ненко"))).otherwise(latin)
