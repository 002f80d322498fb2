"""Replace personal data by surrogates of the same kind.

E-mail and network addresses, phone, card and identity numbers, secrets and titled names are found
by patterns. Each gets a surrogate drawn from a keyed hash of the entity: same format, same letter
case; names also keep gender and script. One entity has one surrogate in all documents, however
its digits are grouped. First names and family names are replaced each on their own, and titles stay, so
"Mrs Anna Lee", "Ms Anna Lee" and "Mrs Lee" still are the same person.

Different entities stay different: the distinct entities of all documents are checked, and one
whose surrogate is taken, or is itself an entity of the corpus, draws again. Surrogates get longer with
later draws, so there are always enough. Everything is an expression, aggregate or join of Spark SQL.

Defined results: null stays null; texts without personal data are unchanged; texts of any length are read as
wholes; an empty table gives an empty result; a column of the input named `_replaced` is replaced. Whoever holds
the key can repeat the replacement; without it, nothing leads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm.tables import documents
from streakline.session import materialize

# Phone numbers by their number of digits where the country fixes it, so that a number that follows isn't taken along.
PHONES = (
    # 415-555-0101, with or without a country code
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    # +33 1 23 45 67 89, 0034 612 345 678, +44 (0)20 7946 0958
    r"(?<![\w+])(?:\+|00)(?:[17](?:[ ./()-]{0,2}\d){10}|3[34](?:[ .-]?\(0\))?(?:[ ./()-]{0,2}\d){9}"
    r"|[1-9](?:[ ./()-]{0,2}\d){7,14})(?!\w)",
    # 06 12 34 56 78, 030 1234567, (0171) 234 5678, but no dates
    r"(?<![\w+])(?<!\d[.,])(?!\d{1,2}[./-]\d{1,2}[./-](?:19|20)\d{2}(?!\d))"
    r"(?:0[1-9](?:[ .-]?\d{2}){4}|\(?0[1-9](?:[ ./()-]{0,3}\d){7,10})(?!\w)",
    # 612 345 678, 612 34 56 78, 91 234 56 78
    r"(?<![\w+])(?<!\d[ .,-])(?:[6-9]\d{2}(?:(?:[ -]\d{3}){2}|(?:[ -]\d{2}){3})|[89]\d[ -]\d{3}(?:[ -]\d{2}){2})"
    r"(?!\w|[ .,-]\d)",
    # 8 (495) 123-45-67
    r"(?<![\w+])8[ -]?(?:\(\d{3}\)|\d{3})[ -]?\d{3}[ -]\d{2}[ -]\d{2}(?!\w)",
)
# Patterns by kind of entity, tried in this order at each place of a text. Each can only begin
# where no word is under way, which keeps matching linear in very long words.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+",
    "secret": r"(?<!\w)(?:[0-9a-fA-F]{32,64}|AKIA[0-9A-Z]{16}|ghp_\w{36})(?!\w)",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "address6": r"(?<![\w:])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?=[a-fA-F:]*\d)(?:(?:[0-9a-fA-F]{1,4}:){1,6}"
                r"(?::[0-9a-fA-F]{1,4}){1,6}|(?:[0-9a-fA-F]{1,4}:){2,7}:))(?![\w:]|\.\d)",
    # Social security (123-45-6789), national insurance (AB 12 34 56 C) and Spanish numbers (12345678Z, X1234567L)
    "identity": r"(?<![\w-])(?:\d{3}-\d{2}-\d{4}|[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]|(?:\d{8}|[XYZ]-?\d{7})-?[A-Z])(?![\w-])",
    "phone": "|".join(PHONES),
    "card": r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)",
    "person": r"(?<!\w)(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|M\.|Mme|Monsieur|Madame|Señor|Señora|Sra?\.|Господин|Госпожа)\.? "
              r"\p{Lu}[\p{L}-]++(?: \p{Lu}[\p{L}-]++)?",
}
ANY = "|".join(PATTERNS.values())
# What every entity has something of. Most texts have none, and this is much faster to tell.
HINT = r"[\d@]|[a-fA-F]{32}|AKIA|ghp_|M[rsm.]|Dr|Prof|Miss|Herr|Frau|Monsieur|Madame|Señor|Sra?\.|Госп"
# What a phone number keeps: its country code, or the 0 before an area code.
PHONE_START = (r"^\(?(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?|0)")
# Titles that tell a man's or a woman's name. After others, the last letter of the first name decides.
FEMALE, MALE = r"^(Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|Госпожа)\b", r"^(Mr|Herr|M|Monsieur|Señor|Sr|Господин)\b"
# New names are made of syllables: a letter for each hexadecimal digit, by script.
CONSONANTS = {"latin": "bdfghjklmnprstvz", "cyrillic": "бвгджзклмнпрстфх"}
VOWELS = {"latin": "aeiouaeiouaeioua", "cyrillic": "аеиоуаеиоуаеиоуа"}
SYLLABLES = 4
# A surrogate of fixed length gets longer when so many were taken.
FIXED_DRAWS = 8


def _is_a(entity: Column, kind: str) -> Column:
    return entity.rlike(f"^(?:{PATTERNS[kind]})$")


def canonical(entity: Column) -> Column:
    """What an entity is told by, in lower case: its letters and digits. E-mail and network addresses count as they are."""
    whole = F.lit(False)
    for kind in ("email", "address", "address6"):
        whole = whole | _is_a(entity, kind)
    return F.lower(F.when(whole, entity).otherwise(F.regexp_replace(entity, r"[^\p{L}\p{N}]", "")))


def _name_parts(entity: Column) -> tuple[Column, Column]:
    """What a titled person's first name (null if not given) and family name are told by."""
    words = F.split(entity, " ")
    given = F.when(F.size(words) == 3, F.lower(F.get(words, F.lit(1))))
    female = entity.rlike(FEMALE) | (~entity.rlike(MALE) & given.rlike("[aeiаея]$"))
    return F.concat(F.when(female, F.lit("woman ")).otherwise(F.lit("man ")), given), F.concat(
        F.lit("family "), F.lower(F.get(words, F.size(words) - 1)))


def names_of(entity: Column) -> Column:
    """What is replaced as one: the parts of a person's name, or the whole of any other entity."""
    return F.when(_is_a(entity, "person"), F.array_compact(F.array(*_name_parts(entity)))).otherwise(F.array(canonical(entity)))


def invented(part: Column, key: str, draw: Column) -> Column:
    """A new name in place of a part of a person's name, in lower case."""
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), draw.cast("string"), part), 512)

    def written(script: str) -> Column:
        first, second = [F.translate(digest, "0123456789abcdef", letters[script]) for letters in (CONSONANTS, VOWELS)]
        syllables = F.transform(F.sequence(F.lit(1), draw + SYLLABLES), lambda i: F.concat(
            F.substring(first, i, F.lit(1)), F.substring(second, i + 64, F.lit(1))))
        ending = F.when(part.startswith("woman "), F.lit(VOWELS[script][0])).otherwise(F.lit(CONSONANTS[script][9]))
        return F.concat(F.array_join(syllables, ""), F.when(part.startswith("family "), F.lit("")).otherwise(
            F.concat(F.substring(first, 60, 1), ending)))
    return F.when(part.rlike(r"\p{IsCyrillic}"), written("cyrillic")).otherwise(written("latin"))


def redrawn_entity(entity: Column, key: str, draw: Column) -> Column:
    """The replacement of an entity other than a person; `draw` counts up when earlier ones were taken."""
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), draw.cast("string"), canonical(entity)), 512)
    digits, letters = F.translate(digest, "abcdef", "012345"), F.translate(digest, "0123456789", "ghijklmnop")

    def redrawn(value: Column) -> Column:
        """Digits for digits and letters for letters; counted among their kind, so that grouping doesn't matter."""
        chars = F.split(value, "")
        return F.aggregate(chars, F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), lambda held, c: F.struct(
            F.concat(held["text"], F.when(c.rlike("[0-9]"), F.substring(digits, held["at"], F.lit(1)))
                     .when(c.rlike(r"\p{Lu}"), F.upper(F.substring(letters, held["at"], F.lit(1))))
                     .when(c.rlike(r"\p{L}"), F.substring(letters, held["at"], F.lit(1))).otherwise(c)).alias("text"),
            F.when(c.rlike(r"[\p{L}0-9]"), held["at"] % 128 + 1).otherwise(held["at"]).alias("at")))["text"]

    byte = lambda i: F.conv(F.substring(digest, i, 2), 16, 10)
    # Later draws have more to choose from.
    domain = F.concat(F.lit("@mail"), F.substring(digest, F.lit(60), 4 + 4 * draw), F.lit(".example.net"))
    network = F.when(draw < FIXED_DRAWS, F.lit("10")).otherwise(byte(7))
    longer = F.when(draw < FIXED_DRAWS, F.lit("")).otherwise(F.substring(digits, F.lit(90), draw - FIXED_DRAWS + 1))
    country = F.regexp_extract(entity, PHONE_START, 0)
    hexed = F.substring(F.when(F.upper(entity) == entity, F.upper(digest)).otherwise(digest), F.lit(1),
                        F.char_length(entity))
    return (F.when(_is_a(entity, "email"), F.concat(redrawn(F.substring_index(entity, "@", 1)), domain))
            .when(entity.rlike("^[0-9a-fA-F]{32,64}$"), hexed)
            .when(_is_a(entity, "address"), F.concat_ws(".", network, byte(1), byte(3), byte(5)))
            .when(_is_a(entity, "address6"), F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, i, 4) for i in range(1, 25, 4)]))
            .when(_is_a(entity, "phone"), F.concat(country, redrawn(
                F.substring(entity, F.char_length(country) + 1, F.char_length(entity))), longer))
            .otherwise(F.concat(redrawn(entity), longer)))


def surrogate(entity: Column, key: str, draws: Column) -> Column:
    """The replacement of an entity. `draws` maps names to their draw; those it doesn't have take their first."""
    def draw(name: Column) -> Column:
        return F.coalesce(draws[name], F.lit(0))
    given, family = _name_parts(entity)
    person = F.concat_ws(" ", F.regexp_extract(entity, r"^\S+", 0),
                         F.when(given.isNotNull(), F.initcap(invented(given, key, draw(given)))),
                         F.initcap(invented(family, key, draw(family))))
    return F.when(_is_a(entity, "person"), person).otherwise(redrawn_entity(entity, key, draw(canonical(entity))))


def entities(text: Column) -> Column:
    """All entities of a text in order, repeats included."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def settle_draws(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """(name, draw) of what must not take its first surrogate, over the entities of all documents."""
    found = docs.select(F.explode(entities(F.col(text))).alias("entity")).distinct()
    names = materialize(found.select("entity", F.explode(names_of(F.col("entity"))).alias("name")).groupBy("name").agg(
        F.min("entity").alias("entity")).withColumn("draw", F.lit(0)), "entities")
    kind = F.regexp_extract("name", "^(?:family|woman|man) ", 0)
    while True:
        result = F.when(kind != "", F.concat(kind, invented(F.col("name"), key, F.col("draw")))).otherwise(
            canonical(redrawn_entity(F.col("entity"), key, F.col("draw"))))
        tried = materialize(names.withColumn("result", result), "drawn")
        owners = tried.groupBy("result").agg(F.min("name").alias("_owner"))
        real = tried.select(F.col("name").alias("result")).distinct().withColumn("_real", F.lit(True))
        again = materialize(tried.join(owners, "result").join(real, "result", "left").where(
            (F.col("name") != F.col("_owner")) | F.col("_real")).select("name", F.lit(1).alias("_more")), "collisions")
        if again.isEmpty():
            return names.where("draw > 0").select("name", "draw")
        names = tried.join(again, "name", "left").select(
            "name", "entity", (F.col("draw") + F.coalesce("_more", F.lit(0))).alias("draw"))


def replace_entities(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with surrogates in place of personal data, and `_replaced`: how many each got."""
    later = materialize(settle_draws(docs, key, text), "later-draws")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if later.isEmpty():
        ready = rows.withColumn("draws", F.lit(None).cast("map<string,int>"))
    else:
        named = docs.select(F.col(doc_id).alias("doc"), F.explode(F.array_distinct(F.flatten(F.transform(
            entities(F.col(text)), names_of)))).alias("name"))
        # Few names collide. Their documents are stored, so Spark knows the size: if it is small, no text is shuffled.
        by_doc = materialize(named.join(later, "name").groupBy("doc").agg(
            F.map_from_entries(F.collect_set(F.struct("name", "draw"))).alias("draws")), "draws-by-document")
        ready = rows.join(by_doc, F.col("row")[doc_id] == F.col("doc"), "left").drop("doc")
    whole = F.col("row")[text]

    def rebuilt(found: Column) -> Column:
        new = F.transform(found, lambda e: surrogate(e, key, F.col("draws")))
        both = F.zip_with(F.split(whole, ANY, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        return F.struct(F.when(F.size(found) > 0, F.array_join(both, "")).otherwise(whole).alias("text"),
                        F.size(found).cast("long").alias("n"))

    # The arrays of one make the entities a variable and the result a row, each computed once.
    done = ready.withColumn("done", F.explode(F.transform(F.array(entities(whole)), rebuilt)))
    return done.select(*[F.col("done.text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "_replaced"],
                       F.when(whole.isNull(), F.lit(0)).otherwise(F.col("done.n")).alias("_replaced"))


def documents_with_surrogates(spark: SparkSession, source_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return replace_entities(documents(spark, source_dir).select("doc_id", "text"), key).withColumnRenamed(
        "_replaced", "n_replaced")
