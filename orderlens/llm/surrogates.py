"""Replace personal data with surrogates of the same type and format.

Detected entities are listed once for the whole corpus.  A keyed hash gives
each a surrogate: digits for digits, letters for letters, names for names of the
same gender and script.  An entity has one surrogate everywhere, so mentions
still refer to the same thing; entities whose surrogate is taken, or is itself
an entity of the corpus, draw again.  Within a document, the given and family
names of a titled person are replaced wherever they stand alone, too.
Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, stored

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|г-н"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа"
TITLES = f"(?:{MALE_TITLES}|{FEMALE_TITLES}|Dr)\\.? "
# Ends before a possessive 's and before a sign that no letter follows.
NAME = "\\p{Lu}(?:\\p{L}|(?!['’]s(?!\\p{L}))['’-](?=\\p{L})){1,40}+"

# What counts as personal data; earlier patterns win where two could start at the same place.
PATTERNS = {
    "email": "(?<![\\w.%+-])[\\w.%+-]++@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+)*\\.[A-Za-z]{2,}",
    "secret": "\\bAKIA[0-9A-Z]{16}\\b|(?<=password=)[^\\s\"']{6,}|(?<=token = \")[^\\s\"]{16,}",
    "ip": "(?<![\\d.])(?:(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)\\.){3}(?:25[0-5]|2[0-4]\\d|1?\\d?\\d)(?![\\d]|\\.\\d)",
    "phone": "(?<![\\w+])(?:\\+\\d{1,3}[ .-]?)?\\(\\d{2,4}\\)[ .-]?\\d{3,4}[ .-]?\\d{3,4}(?!\\d)|(?<![\\w+])\\+\\d{1,3}(?:[ .-]?\\d{2,4}){2,5}(?!\\d)|(?<![\\w.-])\\d{3}[.-]\\d{3}[.-]\\d{4}(?![\\w-])",
    "card": "(?<![\\w.-])\\d(?:[ -]?\\d){12,18}(?![\\w-])",
    "name": f"(?<!\\p{{L}}){TITLES}{NAME}(?: {NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A cheap test that every text with an entity passes.
HINT = f"@|\\+\\d|\\d[ -]?\\d[ -]?\\d|\\d\\.\\d|AKIA|password=|token = |{TITLES}\\p{{Lu}}"

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Given names and syllables of family names, by script.
NAMES = {
    "latin": {
        "male": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Nils Oscar Paul Robin Simon Tom Victor",
        "female": "Alma Bella Clara Diana Emma Flora Greta Helen Irene Julia Karin Laura Marie Nora Olga Paula Rosa Sara Tina Vera",
        "family": "ba ber dan del fen gar hol kin lan mar nel or pen ral sen tor val wen zel dor",
    },
    "cyrillic": {
        "male": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Юрий",
        "female": "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Ксения Лидия Мария Нина Ольга Полина София Юлия",
        "family": "ба бер ван гор дал зор кал лев мар нов пол рам сев тар фил хор чен шал юр дон",
    },
}

FORMAT_ATTEMPTS = 8  # draws in an entity's own format before all of them count as taken


def number(seed: Column, place) -> Column:
    """A number from 0 to 65535 out of a hex digest, another for each of 31 places."""
    place = place if isinstance(place, Column) else F.lit(place)
    return F.conv(F.substring(seed, (place % 31) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def one_of(words: list[str] | str, n: Column) -> Column:
    """The element number ``n`` of a short list or of a string's letters, counted around."""
    return F.element_at(F.array(*map(F.lit, words)), n % len(words) + 1)


def same_format(text: Column, seed: Column) -> Column:
    """``text`` with other digits and letters in the places of digits and letters."""

    def other(letter: Column, i: Column) -> Column:
        n = number(seed, i) + i
        digit = (n % 10).cast("string")
        small, large = (F.substring(F.lit(alphabet), n % 26 + 1, F.lit(1)) for alphabet in (LOWER, UPPER))
        return F.when(letter.rlike("[0-9]"), digit).when(letter.rlike("[A-Z]"), large).when(letter.rlike("\\p{L}"), small).otherwise(letter)

    letters = F.filter(F.split(text, ""), lambda x: x != "")
    return F.array_join(F.transform(letters, other), "")


def only_letters(text: Column, seed: Column, attempt: Column) -> Column:
    """Small letters in the length of ``text``; later attempts get longer, so that free ones never run out."""
    places = F.sequence(F.lit(1), F.length(text) + F.greatest(attempt - 2 * FORMAT_ATTEMPTS, F.lit(0)))
    return F.array_join(F.transform(places, lambda i: F.substring(F.lit(LOWER), (number(seed, i) + i) % 26 + 1, F.lit(1))), "")


def valid_card(digits: Column) -> Column:
    """``digits`` with the last one replaced so that the Luhn checksum holds."""
    held = F.filter(F.split(F.regexp_replace(digits, "[^0-9]", ""), ""), lambda x: x != "")
    body = F.reverse(F.slice(held, 1, F.size(held) - 1))
    doubled = F.transform(body, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    check = (10 - F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10) % 10
    return F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), check.cast("string"))


def by_script(value: Column, choose) -> Column:
    """``choose`` from the names of the script that ``value`` ends in."""
    return F.when(value.rlike("\\p{IsCyrillic}$"), choose(NAMES["cyrillic"])).otherwise(choose(NAMES["latin"]))


def other_family(seed: Column, attempt: Column):
    """A family name of four syllables; of eight once the short ones are used up."""

    def choose(script: dict[str, str]) -> Column:
        short, more = (F.concat(*[one_of(script["family"].split(), number(seed, i)) for i in places]) for places in (range(4), range(4, 8)))
        return F.initcap(F.when(attempt < FORMAT_ATTEMPTS, short).otherwise(F.concat(short, more)))

    return choose


def other_given(title: Column, seed: Column, attempt: Column):
    """A given name of the title's gender; a double one once single names are used up."""

    def choose(script: dict[str, str]) -> Column:
        def name(place: int) -> Column:
            male, female = (one_of(script[kind].split(), number(seed, place)) for kind in ("male", "female"))
            either = F.when(number(seed, 9) % 2 == 0, male).otherwise(female)
            return F.when(title.rlike(f"^(?:{MALE_TITLES})\\b"), male).when(title.rlike(f"^(?:{FEMALE_TITLES})\\b"), female).otherwise(either)

        return F.when(attempt < 3, name(5)).otherwise(F.concat(name(5), F.lit("-"), name(6), F.initcap(one_of(script["family"].split(), number(seed, 7)))))

    return choose


def resolve(entities: DataFrame, draw) -> DataFrame:
    """``entities`` (value, ...) with a ``surrogate`` each, no two alike and none an entity itself.

    ``draw`` builds the surrogate from the columns and ``attempt``.  Of entities
    that drew the same, the first by value keeps it and the others draw again.
    """
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = stored(drawn.withColumn("surrogate", draw(F.col("attempt"))), "surrogates")
        holders = drawn.groupBy("surrogate").agg(F.min("value").alias("holder"))
        real = drawn.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = drawn.join(holders, "surrogate").join(real, "surrogate", "left")
        checked = checked.withColumn("again", (F.col("value") != F.col("holder")) | F.coalesce("real", F.lit(False)))
        if checked.where("again").isEmpty():
            return drawn.drop("attempt")
        drawn = checked.withColumn("attempt", F.col("attempt") + F.col("again").cast("int")).drop("surrogate", "holder", "real", "again")


def surrogate_map(values: DataFrame, key: str) -> DataFrame:
    """(value, kind, surrogate) for every distinct entity of ``values`` (value)."""
    value = F.col("value")
    kind = F.when(value.rlike(f"^{PATTERNS['name']}$"), "name")
    for name in ("email", "ip"):
        kind = kind.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name)
    kind = kind.when(value.rlike("^[+(]|^\\d{3}[.-]\\d{3}[.-]\\d{4}$"), "phone").when(value.rlike("^\\d(?:[ -]?\\d){12,18}$"), "card").otherwise("secret")
    entities = values.distinct().withColumn("kind", kind)
    words = F.when(F.col("kind") == "name", F.split(F.regexp_replace("value", f"^{TITLES}", ""), " "))
    entities = stored(entities.withColumn("family", F.element_at(words, -1)).withColumn("given", F.size(words) > 1), "surrogates")

    def seed(text: Column, attempt: Column) -> Column:
        return F.sha2(F.concat_ws("\u0001", F.lit(key), text, attempt.cast("string")), 512)

    families = entities.where("family is not null").select(F.col("family").alias("value")).distinct()
    families = resolve(families, lambda attempt: by_script(value, other_family(seed(value, attempt), attempt)))
    families = families.select(F.col("value").alias("family"), F.col("surrogate").alias("other_family"))

    def draw(attempt: Column) -> Column:
        drawn, title = seed(value, attempt), F.regexp_extract("value", f"^{TITLES}", 0)
        given = F.when(F.col("given"), F.concat(by_script(value, other_given(title, drawn, attempt)), F.lit(" "))).otherwise("")
        country = F.regexp_extract("value", "^\\+\\d{1,3}(?=[ .(-])", 0)
        phone = F.concat(country, same_format(F.substring(value, F.length(country) + 1, F.length(value)), drawn))
        octets = F.concat_ws(".", *[(number(drawn, i) % 254 + 1).cast("string") for i in range(4)])
        mail = F.concat(same_format(F.substring_index("value", "@", 1), drawn), F.lit("@"), F.substring(drawn, F.lit(120), F.lit(4)), F.lit(".example"))
        found = F.when(F.col("kind") == "name", F.concat(title, given, F.col("other_family"))).when(F.col("kind") == "email", mail)
        found = found.when(F.col("kind") == "ip", octets).when(F.col("kind") == "phone", phone)
        found = found.when(F.col("kind") == "card", valid_card(same_format(value, drawn))).otherwise(same_format(value, drawn))
        # A masked secret has nothing to change, and a short format may have no free value left.
        fixed = ~value.rlike("[0-9\\p{L}]") | ((attempt >= FORMAT_ATTEMPTS) & (F.col("kind") != "name"))
        return F.when(fixed, only_letters(value, drawn, attempt)).otherwise(found)

    return resolve(entities.join(families, "family", "left"), draw).select("value", "kind", "surrogate")


def name_parts(values: Column, surrogates: Column) -> Column:
    """(name, other) for each given and family name among a text's ``values``, the longest first.

    A name that several persons of the text share goes with the first of them.
    """

    def parts(value: Column, surrogate: Column) -> Column:
        real, other = (F.split(F.regexp_replace(x, f"^{TITLES}", ""), " ") for x in (value, surrogate))
        pairs = F.zip_with(real, other, lambda name, new: F.struct((-F.length(name)).alias("size"), name.alias("name"), new.alias("other")))
        return F.when(value.rlike(f"^{PATTERNS['name']}$"), pairs).otherwise(F.slice(pairs, 1, 0))

    found = F.flatten(F.zip_with(values, surrogates, parts))
    return F.array_sort(F.filter(found, lambda part, i: F.array_position(found.getField("name"), part.getField("name")) == i + 1))


def filled(gaps: Column, values: Column) -> Column:
    """``gaps`` joined, with one of ``values`` in between each."""
    return F.array_join(F.zip_with(gaps, values, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")


def with_surrogates(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, plus ``n_replaced``.

    ``key`` makes the surrogates; the same key gives the same ones.  Texts
    without personal data, null and empty ones included, stay as they are.
    """
    text = F.col(text_col)
    listed = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    marked = docs.withColumn("_found", F.coalesce(listed, F.array().cast("array<string>")))
    touched = stored(marked.where(F.size("_found") > 0).withColumn("_key", F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"))), "surrogates")
    spans = touched.select("_key", F.posexplode("_found").alias("place", "value"))
    known = surrogate_map(spans.select("value"), key)
    replaced = spans.join(known.select("value", "surrogate"), "value")
    replaced = replaced.groupBy("_key").agg(F.array_sort(F.collect_set(F.struct("place", "surrogate"))).getField("surrogate").alias("_new"))
    changed = touched.join(replaced, "_key").withColumn("_gaps", F.split(text, ANY, -1)).withColumn("_names", name_parts(F.col("_found"), F.col("_new")))
    names = F.col("_names.name")
    alone = F.concat(F.lit("(?<!\\p{L})(?:"), F.array_join(names, "|"), F.lit(")(?!\\p{L})"))
    changed = changed.withColumn("_alone", F.when(F.size("_names") > 0, alone).otherwise("(?!)"))  # (?!) is found nowhere
    mentions = F.transform("_gaps", lambda gap: F.regexp_extract_all(gap, F.col("_alone"), F.lit(0)))
    changed = changed.withColumn("_mentions", mentions)

    def renamed(gap: Column, found: Column) -> Column:
        others = F.transform(found, lambda name: F.element_at(F.col("_names.other"), F.array_position(names, name).cast("int")))
        return F.when(F.size(found) > 0, filled(F.split(gap, F.col("_alone"), -1), others)).otherwise(gap)

    rebuilt = filled(F.zip_with("_gaps", "_mentions", renamed), F.col("_new"))
    changed = changed.withColumn(text_col, rebuilt).withColumn("n_replaced", F.size("_found") + F.size(F.flatten("_mentions")))
    same = marked.where(F.size("_found") == 0).withColumn("n_replaced", F.lit(0))
    columns = [*docs.columns, "n_replaced"]
    return same.select(*columns).union(changed.select(*columns))


def surrogate_report(spark: SparkSession, root: str, key: str = "corpus") -> DataFrame:
    """Corpus documents with personal data replaced by surrogates."""
    return with_surrogates(documents(spark, root).select("doc_id", "text"), key)
