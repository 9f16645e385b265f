"""Replacing personal data and secrets by surrogates of the same kind and form.

Found are e-mail addresses, international and national phone numbers, card,
social-security and bank-account numbers, IPv4 addresses, access keys, values
given after words such as ``password=``, and names after a title, with all other
mentions of these names in the same text. Each distinct value gets one surrogate, drawn
from a keyed digest of it, so the same person, address or key stays the same
throughout the corpus and cannot be told without the key:

* digits become digits and letters become letters of the same case, Cyrillic for
  Cyrillic and Latin for all others; signs, lengths and labels stay; hexadecimal
  values stay hexadecimal;
* e-mail addresses move to reserved domains, one per original domain;
* names keep their title; each surname has its own surrogate, the same with and
  without a given name; given names match the title's gender and the name's
  script, and differ between people of one surname.

Surrogates that two values share, or that are somebody's real value, are drawn
again until all are distinct. After a few draws they also grow longer, so there
are enough for any number of values. Everything runs on column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import checkpointed
from sparkmine.sources.tables import table_path

#: Draws of the value's own length; each later one is a digit longer.
SAME_LENGTH_DRAWS = 5
_CYRILLIC = "абвгдежзийклмнопрстуфхцчшщъыьэюя"

_TITLES = {
    "male": ["Mr", "Herr", "Señor", "Sr", "Monsieur", "Signor", "Г-н", "Господин"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Signora", "Г-жа", "Госпожа"],
    "any": ["Dr", "Prof"],
}
#: Given names by script and gender; a title without gender takes from both.
_GIVEN = {
    ("latin", "male"): ["Adam", "Bruno", "Carl", "Daniel", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon",
                        "Martin", "Nico", "Oscar", "Paul", "Simon", "Victor"],
    ("latin", "female"): ["Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Greta", "Helen", "Irene", "Julia",
                          "Laura", "Maria", "Nora", "Olivia", "Sara", "Vera"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Игорь", "Кирилл"],
    ("cyrillic", "female"): ["Алина", "Вера", "Дарья", "Елена", "Жанна", "Ирина", "Ксения", "Мария"],
}
_SYLLABLES = {
    "latin": ["bar", "den", "fel", "gor", "han", "kel", "lin", "mar", "nor", "pel", "rin", "sol", "tam", "ver", "wen", "zan"],
    "cyrillic": ["бар", "вел", "гор", "дан", "зим", "кол", "лин", "мар", "нов", "пет", "рог", "сол", "тар", "фед", "хол", "яр"],
}

_ALL_TITLES = "|".join(sorted((t for ts in _TITLES.values() for t in ts), key=len, reverse=True))
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*"
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?i:\b(?:password|passwd|secret|token|api_?key)\b ?[=:] ?\"?)(?=[^\s\"]*[\p{L}\p{N}])[^\s\"]{8,}",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3,4}[ -]?\d{3,4}\b",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "card": r"\b\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}\b",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "national_phone": r"(?=[(\d])(?<![\w.+-])(?:(?:1[-. ])?(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}"
                      r"|(?:\(0\d{2,4}\)|0\d{2,4})[ /-]\d{3,4}[ -]?\d{3,4}|0\d(?:[ .]\d{2}){4})(?![\w-]|\.\d)",
    "name": rf"(?<![\p{{L}}\p{{N}}])(?:{_ALL_TITLES})\.? {_NAME_WORD}(?: {_NAME_WORD})?",
}
#: Nothing but a number starts inside a word; asking this first saves trying all patterns at each letter.
ANY_PATTERN = r"(?:(?<![A-Za-z])|(?=[+\d]))(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"


def _digest(key: str, value: Column, draw: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), draw.cast("string"), F.lower(value)), 512)


def _number(digest: Column, place: Column | int) -> Column:
    """The ``place``-th of 64 numbers from 0 to 255 in a digest."""
    at = (place if isinstance(place, Column) else F.lit(place)) % 64 * 2 + 1
    return F.conv(F.substr(digest, at.cast("int"), F.lit(2)), 16, 10).cast("int")


def _same_form(value: Column, digest: Column, draw: Column) -> Column:
    """Another value of the same form: digits for digits, letters for letters."""
    letters = F.when(value.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)

    def other(sign: Column, place: Column) -> Column:
        n = _number(digest, place)
        cyrillic = F.substr(F.lit(_CYRILLIC), n % len(_CYRILLIC) + 1, F.lit(1))
        return (F.when(sign.rlike(r"\p{N}"), (n % 10).cast("string"))
                .when(sign.rlike("[a-z]"), F.char(97 + n % letters))
                .when(sign.rlike("[A-Z]"), F.char(65 + n % letters))
                .when(sign.rlike(r"(?=\p{IsCyrillic})\p{Lu}"), F.upper(cyrillic))
                .when(sign.rlike(r"(?=\p{IsCyrillic})\p{L}"), cyrillic)
                .when(sign.rlike(r"\p{Lu}"), F.char(65 + n % 26))
                .when(sign.rlike(r"[\p{L}\p{M}]"), F.char(97 + n % 26)).otherwise(sign))

    more = F.repeat(F.lit("0"), F.greatest(draw - SAME_LENGTH_DRAWS + 1, F.lit(0)))
    return F.array_join(F.transform(F.split(F.concat(value, more), ""), other), "")


def _pick(names: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, names)), (number % len(names) + 1).cast("int"))


def _syllables(script: str, digest: Column, count: Column) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _pick(_SYLLABLES[script], _number(digest, i))), "")


def _name_part(group: Column, value: Column, key: str, draw: Column) -> Column:
    """The ``draw``-th surrogate of a surname, or of a given name; later ones have more syllables."""
    digest = _digest(key, value, draw)
    gender = F.substring_index(group, " ", 1)

    def named(script: str) -> Column:
        men, women = _GIVEN[script, "male"], _GIVEN[script, "female"]
        given = (F.when(gender == "male", _pick(men, _number(digest, 0)))
                 .when(gender == "female", _pick(women, _number(digest, 0)))
                 .otherwise(_pick(men + women, _number(digest, 0))))
        longer = draw - SAME_LENGTH_DRAWS + 1
        return (F.when(gender == "surname", F.initcap(_syllables(script, digest, draw + 3)))
                .when(longer > 0, F.concat(given, _syllables(script, digest, F.greatest(longer, F.lit(1)))))
                .otherwise(given))

    return F.when(value.rlike(r"\p{IsCyrillic}"), named("cyrillic")).otherwise(named("latin"))


def surrogate(value: Column, key: str, draw: Column) -> Column:
    """The ``draw``-th surrogate of a value found by ``ANY_PATTERN``, other than a name."""
    digest = _digest(key, value, draw)
    whole = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items() if kind != "name"}
    local, domain = F.substring_index(value, "@", 1), F.lower(F.substring_index(value, "@", -1))
    host = F.concat(F.lit("mail"), F.substr(_digest(key, domain, F.lit(0)), F.lit(1), F.lit(6)), F.lit(".example.org"))
    label = F.regexp_extract(value, r"^[^=:]*[=:] ?\"?", 0)
    hidden = F.substr(value, F.length(label) + 1)
    country = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    number = F.concat(country, _same_form(F.substr(value, F.length(country) + 1), digest, draw))
    trunk = F.regexp_extract(value, r"^(?:\(?0|1(?=[-. ]))", 0)
    local_number = F.concat(trunk, _same_form(F.substr(value, F.length(trunk) + 1), digest, draw))
    octets = F.concat_ws(".", *[(_number(digest, i) % 223 + 1).cast("string") for i in range(4)])
    return (F.when(whole["email"], F.concat(_same_form(local, digest, draw), F.lit("@"), host))
            .when(whole["secret"], F.concat(label, _same_form(hidden, digest, draw)))
            .when(whole["access_key"], F.concat(F.lit("AKIA"), _same_form(F.substr(value, F.lit(5)), digest, draw)))
            # 555 numbers are set aside for fiction in the +1 area.
            .when(whole["phone"], F.when(country == "+1", F.regexp_replace(number, r"\d{3}([ -]?\d{4})$", "555$1"))
                  .otherwise(number))
            .when(whole["national_phone"], F.when(trunk.endswith("0"), local_number)
                  .otherwise(F.regexp_replace(local_number, r"\d{3}([-. ]\d{4})$", "555$1")))
            .when(whole["ip"], octets)
            .when(whole["card"], F.concat(F.substr(value, F.lit(1), F.lit(1)), _same_form(F.substr(value, F.lit(2)), digest, draw)))
            .when(whole["account"], F.concat(F.substr(value, F.lit(1), F.lit(2)), _same_form(F.substr(value, F.lit(3)), digest, draw)))
            .otherwise(_same_form(value, digest, draw)))


def _distinct_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """``group, part, new``: a surrogate for each part, distinct and new within its group."""
    def drawn_from(draw: Column) -> Column:
        return (F.when(F.col("group") == "", surrogate(F.col("part"), key, draw))
                .otherwise(_name_part(F.col("group"), F.col("part"), key, draw)))

    drawn = checkpointed(parts.distinct().withColumn("draw", F.lit(0)).withColumn("new", drawn_from(F.col("draw"))))
    real = drawn.select("group", F.col("part").alias("new"), F.lit(True).alias("real"))
    while True:
        owners = drawn.groupBy("group", "new").agg(F.min(F.struct("draw", "part")).alias("owner"))
        judged = (drawn.join(owners, ["group", "new"]).join(real, ["group", "new"], "left")
                  .withColumn("clash", F.col("real").isNotNull() | (F.col("owner.part") != F.col("part"))))
        if judged.filter("clash").isEmpty():
            return drawn.select("group", "part", "new")
        draw = F.col("draw") + F.col("clash").cast("int")
        drawn = checkpointed(judged.select(
            "group", "part", draw.alias("draw"),
            F.when(F.col("clash"), drawn_from(draw)).otherwise(F.col("new")).alias("new")))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """``value, surrogate, mentions`` for the distinct strings ``value``, all surrogates distinct and new.

    Names are put together from the surrogates of their parts: surnames are one
    group, and so are the given names that occur with one surname and gender.
    ``mentions`` holds the same pairs for a name without its title, and for its parts.
    """
    value = F.col("value")
    title = F.regexp_extract(value, rf"^(?:{_ALL_TITLES})\.?(?= )", 0)
    bare = F.regexp_replace(title, r"\.$", "")
    gender = F.when(bare.isin(_TITLES["male"]), "male").when(bare.isin(_TITLES["female"]), "female").otherwise("any")
    words = F.split(F.substr(value, F.length(title) + 2), " ")
    is_name = value.rlike(f"^(?:{PATTERNS['name']})$")
    split = checkpointed(
        values.select("value").distinct()
        .select("value", F.when(is_name, title).alias("title"), F.when(is_name, gender).alias("gender"),
                F.when(is_name, F.element_at(words, -1)).otherwise(value).alias("part"),
                F.when(is_name & (F.size(words) > 1), F.element_at(words, 1)).alias("given"))
        .withColumn("group", F.when(F.col("title").isNull(), "").otherwise("surname"))
        .withColumn("given_group", F.when(F.col("given").isNotNull(), F.concat_ws(" ", "gender", "part"))))
    parts = split.select("group", "part").unionByName(
        split.filter("given is not null").select(F.col("given_group").alias("group"), F.col("given").alias("part")))
    new = _distinct_surrogates(parts, key)
    given = new.select(F.col("group").alias("given_group"), F.col("part").alias("given"), F.col("new").alias("new_given"))

    def pair(old: Column, other: Column) -> Column:
        return F.struct(old.alias("value"), other.alias("surrogate"), F.lit(True).alias("loose"))

    surname, first = pair(F.col("part"), F.col("new")), pair(F.col("given"), F.col("new_given"))
    both = pair(F.concat_ws(" ", "given", "part"), F.concat_ws(" ", "new_given", "new"))
    return (split.join(new, ["group", "part"]).join(given, ["given_group", "given"], "left")
            .select("value", F.concat_ws(" ", "title", "new_given", "new").alias("surrogate"),
                    F.when(F.col("title").isNull(), F.array()).when(F.col("given").isNull(), F.array(surname))
                    .otherwise(F.array(surname, first, both)).alias("mentions")))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text",
                          count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and their number in a last column ``count_col``.

    A column of that name that ``docs`` already has gives way to it.

    Texts without findings, empty and null ones included, stay as they are; all
    other columns, also null ids and repeated rows, pass through.
    """
    text = F.col(f"_row.{text_col}")
    columns = [c for c in docs.columns if c != count_col]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"))
    hit = F.coalesce(text.rlike(ANY_PATTERN), F.lit(False))
    # Texts without findings take no part in any shuffle.
    clean = rows.filter(~hit).select("_row.*", F.lit(0).cast("long").alias(count_col))
    # The others are matched by their text's digest: equal texts have equal findings.
    found = rows.filter(hit).withColumn("_text_key", F.sha2(text, 256))
    values = F.array_distinct(F.regexp_extract_all(text, F.lit(ANY_PATTERN), F.lit(0)))
    held = checkpointed(found.select("_text_key", F.explode(values).alias("value")).distinct())
    whole = F.array(F.struct("value", "surrogate", F.lit(False).alias("loose")))
    pairs = (held.join(surrogate_table(held, key), "value").groupBy("_text_key")
             .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list(F.concat(whole, "mentions")))), False).alias("_pairs")))
    # Two people of one given name share its mentions; longer names come first.
    once = F.filter("_pairs", lambda p, i: (i == 0) | (F.get("_pairs", i - 1)["value"] != p["value"]))
    known = pairs.select("_text_key", once.alias("_pairs")).select(
        "_text_key", F.map_from_entries(F.transform("_pairs", lambda p: F.struct(p["value"], p["surrogate"]))).alias("_new"),
        F.array_join(F.transform(F.filter("_pairs", lambda p: p["loose"]), lambda p: p["value"]), "|").alias("_names"))
    # A name does not end inside a word or an e-mail address.
    pattern = F.when(F.col("_names") == "", ANY_PATTERN).otherwise(F.concat(
        F.lit(ANY_PATTERN + r"|(?<![\p{L}\p{N}])(?:"), "_names", F.lit(r")(?![\p{L}\p{N}]|[\w.%+-]*@)")))
    matched = (found.join(known, "_text_key").withColumn("_pattern", pattern)
               .withColumn("_found", F.regexp_extract_all(text, F.col("_pattern"), F.lit(0))))
    between = F.split(text, F.col("_pattern"), -1)
    new = F.transform("_found", lambda value: F.coalesce(F.element_at("_new", value), value))
    joined = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    fields = [(joined if c == text_col else F.col(f"_row.`{c}`")).alias(c) for c in columns]
    replaced = matched.select(*fields, F.size("_found").cast("long").alias(count_col))
    return clean.unionByName(replaced)


def document_surrogates(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents' texts with personal data and secrets replaced."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return replace_personal_data(docs, key)
