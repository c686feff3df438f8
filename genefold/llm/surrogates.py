"""Surrogates for personal data: keyed replacements of the same type and format.

Mail addresses, network addresses, phone, card, account and social security
numbers and titled names are replaced by made-up ones.  A surrogate depends only on the key
and the entity, so every mention of an entity gets the same one, in every
document and however it is written.  First and last names are replaced apart,
and a document's titled names also where they stand without their title.  A
check over the different entities of the corpus, first names among them, finds
surrogates that two entities share or that equal a real one, and draws those
again; so different people stay different.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.llm.common import content_key, let, read_landed, stored

#: The titles that mark a name, by the gender they tell.
MALE_TITLES = ("Mr", "Mister", "Sir", "Herr", "Monsieur", "Señor", "Господин", "Κύριος")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Señora", "Госпожа", "Κυρία")
#: Titles of any gender; a first name that ends like most female ones then counts as one.
OTHER_TITLES = ("Dr", "Doctor", "Prof", "Professor", "Доктор", "Δρ")
TITLES = MALE_TITLES + FEMALE_TITLES + OTHER_TITLES
FEMALE_ENDING = "[aаяαηά]$"
#: Sixteen first names for each script and gender, one for each hexadecimal digit.
FIRST_NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul".split(),
    ("latin", "female"): "Anna Berta Clara Diana Emma Flora Greta Helena Ida Julia Klara Laura Maria Nora Olga Paula".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Максим Никита Олег Павел Роман Степан".split(),
    ("cyrillic", "female"): "Анна Белла Вера Галина Дарья Елена Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Раиса".split(),
    ("greek", "male"): "Άρης Βασίλης Γιώργος Δημήτρης Ηλίας Θανάσης Ιάσων Κώστας Λάμπρος Μάριος Νίκος Ορέστης Πέτρος Σπύρος Τάσος Φώτης".split(),
    ("greek", "female"): "Άννα Βάσω Γεωργία Δήμητρα Ελένη Ζωή Ηρώ Θάλεια Ιωάννα Κατερίνα Λουκία Μαρία Νίκη Ξένια Όλγα Σοφία".split(),
}
#: The consonants and vowels that stand for hexadecimal digits in made-up words.
SOUNDS = {
    "latin": ("bcdfghjklmnprstv", "aeiouaeiouaeioua"),
    "cyrillic": ("бвгджзклмнпрстфх", "аеиоуаеиоуаеиоуа"),
    "greek": ("βγδζθκλμνξπρστφχ", "αειουαειουαειουα"),
}
#: What ends a made-up first name.
NAME_ENDINGS = {("latin", "male"): "n", ("latin", "female"): "na", ("cyrillic", "male"): "н", ("cyrillic", "female"): "на",
                ("greek", "male"): "ς", ("greek", "female"): "να"}
HEX = "0123456789abcdef"
#: How often a shared surrogate is drawn again. Words grow longer, so only numbers of an exhausted form can still meet.
MOST_DRAWS = 50

_NAME = f"(?!(?:{'|'.join(TITLES)})(?!\\p{{L}}))" + "(?:\\p{Lu}['’])?\\p{Lu}\\p{L}+(?:-\\p{Lu}\\p{L}+){0,2}"
PATTERNS = {
    "mail": "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+){1,126}",
    "account": "(?<!\\w)[A-Z]{2}\\d{2}(?: ?[A-Z0-9]{4}){2,7} ?[A-Z0-9]{1,4}(?!\\w)",
    "address": "(?<![\\w.])(?:\\d{1,3}\\.){3}\\d{1,3}(?![\\w]|\\.\\d)",
    "card": "(?<![\\w.-])\\d{4}[ -]?\\d{4}[ -]?\\d{4}[ -]?\\d{1,7}(?![\\w]|-\\d)",
    "social": "(?<![\\w-])\\d{3}-\\d{2}-\\d{4}(?![\\w-])",
    "phone": "(?<![\\w+])(?:\\+\\d{1,3}[ .-]?)?(?:\\(\\d{2,4}\\)|\\d{3})[ .-]?\\d{3}[ .-]?\\d{4}(?!\\w)",
    "name": f"(?<!\\p{{L}})(?:(?:{'|'.join(TITLES)})\\.? ){{1,3}}{_NAME}(?: {_NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _kind(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(F.regexp_like(value, F.lit(f"^(?:{pattern})$")), F.lit(name)).otherwise(kind)
    return kind


def _word(digits: Column, start: int, syllables: int, script: str) -> Column:
    consonants, vowels = SOUNDS[script]
    parts = []
    for at in range(start, start + 2 * syllables, 2):
        parts += [F.translate(F.substring(digits, at, 1), HEX, consonants), F.translate(F.substring(digits, at + 1, 1), HEX, vowels)]
    return F.concat(*parts)


def _by_script(word: Column, made) -> Column:
    return F.when(F.regexp_like(word, F.lit("^\\p{IsCyrillic}")), made("cyrillic")).when(
        F.regexp_like(word, F.lit("^\\p{IsGreek}")), made("greek")).otherwise(made("latin"))


def _first_name(name: Column, key: str, gender: str, digits: Column, attempt: Column) -> Column:
    """Another first name of the same script and gender: a common one, or a made-up one when that is taken."""

    def pick(script: str) -> Column:
        others = F.array_remove(F.array(*map(F.lit, FIRST_NAMES[script, gender])), name)
        common = F.element_at(others, (F.pmod(F.xxhash64(F.lit(key), name), F.size(others)) + 1).cast("int"))
        more = F.when(attempt > 3, _word(digits, 21, 3, script)).otherwise("")
        return F.when(attempt == 0, common).otherwise(F.initcap(F.concat(_word(digits, 2, 2, script), more, F.lit(NAME_ENDINGS[script, gender]))))

    return _by_script(name, pick)


def _is_title(word: Column) -> Column:
    return F.rtrim(word, F.lit(".")).isin(*TITLES)


def _names(mention: Column) -> Column:
    """The words of a titled name without its titles."""
    return F.filter(F.split(mention, " "), lambda w: ~_is_title(w))


def _gender(mention: Column) -> Column:
    """What the titles tell, or else the ending of the first name."""

    def any_of(titles: tuple[str, ...]) -> Column:
        return F.exists(F.split(mention, " "), lambda w: F.rtrim(w, F.lit(".")).isin(*titles))

    female = any_of(FEMALE_TITLES) | ~any_of(MALE_TITLES) & F.regexp_like(F.get(_names(mention), 0), F.lit(FEMALE_ENDING))
    return F.when(female, "female").otherwise("male")


def entities_of(value: Column) -> Column:
    """What all spellings of a mention's entities share.

    That is the digits of a number, a mail address in lower case, or a last
    name and, behind its gender, a first name.
    """
    kind, names = _kind(value), _names(value)
    person = F.when(F.size(names) > 1, F.array(F.get(names, 1), F.concat(_gender(value), F.lit(" "), F.get(names, 0)))).otherwise(F.array(F.get(names, 0)))
    return F.when(kind == "name", person).otherwise(F.array(
        F.when(kind == "mail", F.lower(value)).when(kind == "address", value).otherwise(F.regexp_replace(value, "[^0-9]", ""))))


def _people(found: Column) -> Column:
    """The first names of ``men`` and ``women`` and all ``names`` among the found mentions."""
    titled = F.filter(found, lambda v: ~F.regexp_like(v, F.lit("[0-9@]")))

    def first_names(gender: str) -> Column:
        full = F.filter(titled, lambda v: (F.size(_names(v)) > 1) & (_gender(v) == gender))
        return F.transform(full, lambda v: F.get(_names(v), 0))

    return F.struct(first_names("male").alias("men"), first_names("female").alias("women"),
                    F.array_distinct(F.flatten(F.transform(titled, _names))).alias("names"))


def _mention_pattern(names: Column) -> Column:
    """Matches all that ``ANY`` does, and the given names without a title, alone or in a row."""
    name = F.concat(F.lit("(?:"), F.array_join(names, "|"), F.lit(")(?!-?\\p{L})(?![A-Za-z0-9._%+-]*@)"))
    return F.when(F.size(names) == 0, F.lit(ANY)).otherwise(
        F.concat(F.lit(ANY + "|(?<!\\p{L})"), name, F.lit("(?: "), name, F.lit("){0,9}")))


def _replaced(value: Column, key: str, attempts: Column, people: Column) -> Column:
    """The surrogate of one mention, written as the mention is."""

    def made(entity: Column) -> Column:
        return surrogate(entity, key, F.coalesce(F.try_element_at(attempts, entity), F.lit(0)))

    def person(words: Column) -> Column:
        names = F.size(F.filter(words, lambda w: ~_is_title(w)))

        def word(w: Column, i: Column) -> Column:
            may_be_first = (i < F.size(words) - 1) | (names == 1)
            return (F.when(_is_title(w), w).when(may_be_first & F.array_contains(people["women"], w), made(F.concat(F.lit("female "), w)))
                    .when(may_be_first & F.array_contains(people["men"], w), made(F.concat(F.lit("male "), w))).otherwise(made(w)))

        return F.array_join(F.transform(words, word), " ")

    def in_form(digits: Column) -> Column:
        return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(F.regexp_like(c, F.lit("^[0-9]$")), F.substring(
            digits, F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)), "")

    return F.when(~F.regexp_like(value, F.lit("[0-9@]")), let(F.split(value, " "), person)).otherwise(
        let(made(entities_of(value)[0]), lambda new: F.when(F.regexp_like(new, F.lit("^[0-9]+$")), in_form(new)).otherwise(new)))


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The surrogate of one entity; ``attempt`` counts how often it was drawn again."""

    def draw(digits: Column) -> Column:
        numbers = F.translate(digits, "abcdef", "135790")
        same_form = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
            F.regexp_like(c, F.lit("^[0-9]$")), F.substring(numbers, i + 1, F.lit(1))).otherwise(c)), "")
        octets = [F.conv(F.substring(digits, 2 * i + 1, 2), 16, 10) for i in range(4)]
        host = F.sha2(F.concat(F.lit(key + "|host|"), F.lower(F.substring_index(value, "@", -1))), 256)
        tail = F.regexp_extract(F.substring_index(value, "@", 1), "[^A-Za-z]*$", 0)
        tail = F.array_join(F.transform(F.split(tail, ""), lambda c, i: F.when(
            F.regexp_like(c, F.lit("^[0-9]$")), F.substring(numbers, i + 20, F.lit(1))).otherwise(c)), "")
        longer = F.when(attempt > 3, _word(digits, 41, 4, "latin")).otherwise("")
        mail = F.concat(_word(digits, 1, 4, "latin"), longer, tail, F.lit("@"), _word(host, 1, 3, "latin"), F.lit(".example.net"))

        def last_name(script: str) -> Column:
            more = F.when(attempt > 3, _word(digits, 41, 4, script)).otherwise("")
            second = F.when(value.contains("-"), F.concat(F.lit("-"), F.initcap(_word(digits, 61, 3, script)))).otherwise("")
            return F.concat(F.regexp_extract(value, "^\\p{L}['’]", 0), F.initcap(F.concat(_word(digits, 2, 4, script), more)), second)

        first = F.substring_index(value, " ", -1)
        kind = _kind(value)
        return (F.when(kind == "mail", mail).when(kind == "address", F.concat_ws(".", *octets))
                .when(value.startswith("female "), _first_name(first, key, "female", digits, attempt))
                .when(value.startswith("male "), _first_name(first, key, "male", digits, attempt))
                .when(F.regexp_like(value, F.lit("^[\\p{L}'’-]+$")), _by_script(value, last_name)).otherwise(same_form))

    return let(F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), value), 512), draw)


def repeated_draws(entities: DataFrame, key: str) -> DataFrame:
    """``value`` and ``attempt`` of the entities whose first surrogate was taken; all others keep attempt 0.

    Each pass gives every surrogate to the smallest entity that drew it, unless
    it is itself a real entity, and lets the rest draw again, up to
    ``MOST_DRAWS`` times.
    """
    drawn = stored(entities.select("value", F.lit(0).alias("attempt"), surrogate(F.col("value"), key, F.lit(0)).alias("made")), "surrogates")
    for _ in range(MOST_DRAWS):
        owners = drawn.groupBy("made").agg(F.min("value").alias("owner"), F.count("*").alias("n")).filter("n > 1").select("made", "owner")
        shared = drawn.join(owners, "made").filter("value <> owner").select("value")
        real = drawn.join(drawn.select(F.substring_index("value", " ", -1).alias("made")), "made", "left_semi").select("value")
        again = stored(shared.union(real).distinct(), "surrogates-taken")
        if again.isEmpty():
            break
        attempt = F.when(F.col("taken"), F.col("attempt") + 1).otherwise(F.col("attempt"))
        drawn = drawn.join(again.withColumn("taken", F.lit(True)), "value", "left").select("value", attempt.alias("attempt"), "made", "taken")
        made = F.when(F.col("taken"), surrogate(F.col("value"), key, F.col("attempt"))).otherwise(F.col("made"))
        drawn = stored(drawn.select("value", "attempt", made.alias("made")), "surrogates")
    return drawn.filter("attempt > 0").select("value", "attempt")


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with surrogates in the text, and ``n_entities``, the number of replaced mentions.

    All rows and columns stay; a column named ``n_entities`` is replaced.  Null
    text stays null.  Texts with the same entities get the same surrogates, and
    repeated rows are equal again.  Texts of any length are read whole; an empty
    table gives an empty result.
    """
    body = F.col(text)
    found = F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(ANY), F.lit(0))
    mentions = stored(
        docs.select(F.inline(let(F.struct(found.alias("found"), content_key(body).alias("key")), lambda d: F.transform(
            F.array_distinct(F.flatten(F.transform(F.array_distinct(d["found"]), entities_of))),
            lambda v: F.struct(d["key"].alias("key"), v.alias("value")))))).distinct(), "entities")
    again = repeated_draws(mentions.select("value").distinct(), key)
    # From a written table, the join can deal the copies of one text out to several tasks.
    attempts = stored(mentions.join(again, "value").groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias("attempts")), "surrogate-attempts")
    rows = docs.select(F.struct(*docs.columns).alias("row"), content_key(body).alias("key")).join(attempts, "key", "left")
    body = F.col("row")[text]

    def rebuilt(people: Column) -> Column:
        def joined(pattern: Column) -> Column:
            pieces = F.arrays_zip(F.split(body, pattern).alias("gap"), F.regexp_extract_all(body, pattern, F.lit(0)).alias("value"))
            return let(pieces, lambda all_pieces: F.struct(
                F.array_join(F.transform(all_pieces, lambda p: F.concat(p["gap"], F.when(p["value"].isNull(), F.lit("")).otherwise(
                    _replaced(p["value"], key, F.col("attempts"), people)))), "").alias("text"),
                (F.size(all_pieces) - 1).alias("n")))

        return let(_mention_pattern(people["names"]), joined)

    changed = let(F.regexp_extract_all(body, F.lit(ANY), F.lit(0)), lambda found: F.when(
        F.size(found) == 0, F.struct(body.alias("text"), F.lit(0).alias("n"))).otherwise(let(_people(found), rebuilt)))
    rows = rows.select("row", F.when(body.isNotNull(), changed).alias("changed"))
    new = {text: F.col("changed.text"), "n_chars": F.length("changed.text").cast("long")}
    columns = [new.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c != "n_entities"]
    return rows.select(*columns, F.coalesce("changed.n", F.lit(0)).alias("n_entities"))


def private_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every landed document with surrogates in place of personal data.

    Whoever has the key can recompute surrogates.  Without one, it comes from
    the environment variable SURROGATE_KEY, or else is drawn anew for this call.
    """
    key = key or os.environ.get("SURROGATE_KEY") or token_hex(16)
    return replace_entities(read_landed(spark, folder, "documents"), key).select("doc_id", "text", "n_entities")
