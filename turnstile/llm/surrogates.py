"""Replacement of personal data by surrogates of the same kind and format.

An entity is replaced by the same surrogate wherever it occurs, so references stay intact,
and no two entities share one. Numbers are told apart by their digits, so that one number in
two spellings gets one surrogate, written in the spelling of each place. Surrogates come from a keyed hash: without the key they tell
nothing about the original. All entities of the corpus are checked against each other before
any text is changed; where two would get one surrogate, or one would get another's original,
the hash is drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.lines import document_key
from turnstile.session import cut_lineage

# Given names that are recognised, by script and gender.
NAMES = {
    "latin female": "Alice Amanda Amelia Andrea Anna Barbara Camille Carla Caroline Catherine Charlotte Chloe Christine Claire Elena Elizabeth Emily "
                    "Emma Eva Hannah Helen Ines Isabel Jennifer Jessica Julia Karen Laura Lena Linda Lisa Lucia Maria Marie Mary Michelle Monica Nicole "
                    "Nora Olivia Patricia Paula Rachel Sandra Sarah Sofia Susan Teresa",
    "latin male": "Adam Alexander Andrew Anthony Antonio Ben Benjamin Carlos Charles Christopher Daniel David Diego Edward Felix Francisco George Hans "
                  "Henry Hugo James Jan Javier John Jonas Joseph Juan Karl Kevin Louis Luis Marco Martin Matthew Michael Nicolas Patrick Paul Peter Pierre "
                  "Richard Robert Samuel Steven Stefan Thomas Victor William",
    "cyrillic female": "Анна Вера Дарья Елена Ирина Мария Наталья Ольга Полина София",
    "cyrillic male": "Алексей Андрей Борис Дмитрий Иван Михаил Николай Олег Павел Сергей",
    "greek female": "Άννα Ελένη Ειρήνη Κατερίνα Μαρία Σοφία",
    "greek male": "Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Γιάννης",
}
# Given names that stand in for them: as many or more of each group, none of them above.
STAND_INS = {
    "latin female": "Adela Agnes Alba Alma Anja Astrid Aurora Beatrix Bianca Birgit Brenda Cecilia Celeste Clara Cora Dagmar Daphne Delia Dorothea Edith "
                    "Elsa Esther Fiona Flora Freya Gisela Greta Harriet Hedwig Imogen Ingrid Iris Isolde Jolanda Judith Leonie Lydia Mabel Matilda Mirjam "
                    "Nadia Odile Ottilie Petra Ramona Rosalind Sabine Selma Thea Ursula Valeria Wilma Yvonne Zelda",
    "latin male": "Albin Alfred Ambrose Anselm Armand Arthur Basil Bernard Bruno Caspar Cedric Clement Conrad Cyril Desmond Dominic Edgar Edmund Emil "
                  "Ernst Eugene Fabian Ferdinand Gaston Gerald Gilbert Godfrey Gustav Harold Hector Horace Hubert Ivo Jasper Julius Lambert Leopold Lionel "
                  "Ludwig Magnus Maurice Norbert Oscar Otto Percival Quentin Rainer Rupert Silas Theodor Tobias Ulrich Valentin Walter",
    "cyrillic female": "Алла Галина Зинаида Инна Клавдия Лариса Нина Раиса Тамара Фаина Юлия",
    "cyrillic male": "Аркадий Виталий Геннадий Ефим Захар Игнат Кирилл Леонид Матвей Семён Тихон",
    "greek female": "Αγγελική Βασιλική Δέσποινα Ζωή Ουρανία Φωτεινή Χριστίνα",
    "greek male": "Άγγελος Βασίλης Ηλίας Θανάσης Μιχάλης Στέλιος Φώτης",
}
TITLES = {"female": "Mrs Ms Miss Mme Frau Sra Señora Madame", "male": "Mr Herr Sr Señor Monsieur", "any": "Dr Prof Professor"}
# Surnames that are also days or months are taken for a person only next to a title or given name.
CALENDAR = frozenset("March April May June July August January Monday Friday Sunday".split())
SYLLABLES = {
    "latin": "ba da fe ga ha jo ka le mi no pa ra se ti vo wa".split(),
    "cyrillic": "ба ва го да же за ко ла ми но па ро са то фу ха".split(),
    "greek": "βα γο δε ζη θα κο λα μι νο πα ρο σα τη φι χα ψη".split(),
}
# Last letters of made-up given names.
ENDINGS = {"latin female": "na", "latin male": "rt", "cyrillic female": "на", "cyrillic male": "н", "greek female": "να", "greek male": "ς"}
# Country calling codes of one and two digits; all others have three.
SHORT_CODES = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")

_GIVEN = {name: group for group, names in NAMES.items() for name in names.split()}
_TITLE = {title: gender for gender, titles in TITLES.items() for title in titles.split()}
_WORD = r"[^\W\d_]++(?:[-'’](?!s\b)[^\W\d_]++)*+"
# Every repetition is bounded or can start only where a run of its characters starts, so
# the time grows with the length of the text, whatever it holds.
ENTITY = re.compile(
    r"(?<!\w)(?:(?P<email>(?<![.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++)"
    r"|(?P<secret>(?<=[\"'=\s])[0-9a-fA-F]{32,}+(?=[\"'\s]|$)"
    r"|(?<![\w-])(?:(?:sk|pk|rk)[-_](?=[\w-]{0,40}\d)[\w-]{16,}+|AKIA[0-9A-Z]{16}\b|gh[pousr]_\w{30,}+|xox[abps]-[\w-]{10,}+|AIza[\w-]{30,}+))"
    r"|(?P<iban>\b[A-Z]{2}\d\d(?:[ ]?(?=[A-Z]{0,4}\d)[A-Z0-9]{4}){2,7}(?:[ ]?\d{1,3})?\b)"
    r"|(?P<ipv6>(?<![\w:])(?=[\da-fA-F]{0,4}:[\da-fA-F]{0,4}:)[\da-fA-F:]{7,39}(?![\w:]))"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?P<card>(?<![\d+-])\d(?:[ -]?\d){12,18}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d(?:[ ./()-]{0,2}\d){7,14}"  # with country code
    r"|\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}"
    r"|0\d(?:[ .-]?\d\d){4}|[1-9]\d\d(?:[ .-]\d\d){3}"  # in pairs
    r"|(?!(?:19|20)\d\d[ .-](?:19|20)\d\d\b)(?!\d\d[ .]\d{3}[ .]\d{3}\b)\d{2,4}[ .-]\d{3,4}[ .-]?\d{3,4})(?!\w))"  # no years, no large amounts
    rf"|(?P<titled>\b(?:{'|'.join(_TITLE)})\b\.?[ ]{_WORD}(?:[ ]{_WORD})?)"
    rf"|(?P<person>\b(?:{'|'.join(_GIVEN)})[ ](?!(?:{'|'.join(_TITLE)})\b){_WORD}))")
NUMBERS = frozenset(["card", "phone", "iban"])


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def _is_address(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return any(c.isdecimal() for c in value)


def _plain(kind: str, value: str) -> str:
    """What tells one entity from another: numbers without separators, addresses in lower case."""
    if kind in NUMBERS:
        return "".join(c for c in value if c.isalnum() or c == "+")
    return value.lower() if kind in ("email", "ipv6") else value


def entities_of(text: str | None) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of the entities in ``text``; they don't overlap.

    Kinds: email, secret (hexadecimal tokens and keys of known forms), iban, ipv6, ip, card,
    phone, given and family. A name is a capitalised word after a title, or a known given
    name and the capitalised word after it; each of its words is an entity of its own, so
    that a later mention by one of them alone refers to the same person.
    """
    text = text or ""
    found, people = [], {}
    for m in ENTITY.finditer(text):
        kind = m.lastgroup
        if kind not in ("titled", "person"):
            if kind != "ipv6" or _is_address(m[0]):
                found.append((m.start(), m.end(), kind, _plain(kind, m[0])))
            continue
        words = list(re.finditer(_WORD, m[0]))
        gender = _TITLE.get(words[0][0])
        named = words[1:] if gender else words
        if len(named) > 1 and not named[1][0][0].isupper():
            named.pop()
        for i, w in enumerate(named):
            if not w[0][0].isupper():
                break
            group = _GIVEN.get(w[0]) if i == 0 else None
            if group is None and i == 0 and len(named) > 1 and gender in ("female", "male"):
                group = f"{_script(w[0])} {gender}"
            kind = people.setdefault(w[0], "given " + group if group else "family")
            found.append((m.start() + w.start(), m.start() + w.end(), kind, w[0]))
    people = {name: kind for name, kind in people.items() if name not in CALENDAR}
    if people:
        starts, ends = [f[0] for f in found], [f[1] for f in found]
        for m in re.finditer(_WORD, text):
            parts = [m] if m[0] in people else re.finditer(r"[^\W\d_]+", m[0]) if "-" in m[0] or "'" in m[0] or "’" in m[0] else ()
            for p in parts:
                start = m.start() + (p.start() if p is not m else 0)
                before = bisect_right(starts, start + len(p[0]) - 1)
                if p[0] in people and (not before or ends[before - 1] <= start):
                    found.append((start, start + len(p[0]), people[p[0]], p[0]))
    return sorted(found)


class _Draw:
    """Keyed pseudo-random numbers for one entity and attempt."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self.state = int.from_bytes(hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha512).digest(), "big")

    def below(self, n: int) -> int:
        self.state, out = divmod(self.state, n)
        if self.state < 1 << 64:
            self.state = int.from_bytes(hashlib.sha512(str((self.state, out)).encode()).digest(), "big")
        return out


def _redrawn(value: str, draw: _Draw, keep: int = 0, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """``value`` with new digits and ASCII letters after its first ``keep`` characters; case and other characters stay."""
    out = []
    for c in value[keep:]:
        if c.isdecimal():
            c = str(draw.below(10))
        elif c.isascii() and c.isalpha():
            new = letters[draw.below(len(letters))]
            c = new.upper() if c.isupper() else new
        out.append(c)
    return value[:keep] + "".join(out)


def _with_check_digit(value: str) -> str:
    """``value`` with its last digit set so that the card checksum holds."""
    digits = [int(c) for c in value if c.isdecimal()]
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[-2::-1]))
    at = max(i for i, c in enumerate(value) if c.isdecimal())
    return value[:at] + str(-total % 10) + value[at + 1:]


def _with_account_check(value: str) -> str:
    """``value``, an IBAN without spaces, with check digits that hold."""
    number = int("".join(str(int(c, 36)) for c in value[4:] + value[:2] + "00"))
    return f"{value[:2]}{98 - number % 97:02}{value[4:]}"


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """A replacement for ``value`` of its kind: same length, case and script.

    Known given names take one of ``STAND_INS`` of their gender and script, each another one;
    further names are made up. Card numbers and IBANs keep a valid checksum valid, phone
    numbers their country code. Emails and network addresses come from reserved ranges. After
    many attempts in vain, numbers grow by a digit and addresses leave the reserved ranges.
    """
    draw = _Draw(key, kind, value, attempt)
    if kind == "email":
        return "".join("abcdefghijklmnopqrstuvwxyz"[draw.below(26)] for _ in range(12)) + "@example.org"
    if kind == "secret":
        if re.fullmatch(r"[0-9a-fA-F]+", value):
            new = "".join("0123456789abcdef"[draw.below(16)] for _ in value)
            return new.upper() if value.isupper() else new
        return _redrawn(value, draw, keep=re.match(r"(?:[A-Za-z]{2,5}[-_]){1,2}|.{4}", value).end())
    if kind == "ipv6":
        return ":".join(["2001:db8", *(f"{draw.below(65536):x}" for _ in range(6))])
    if kind == "ip":
        first = 10 if attempt < 8 else 240 + draw.below(16) if attempt < 32 else 1 + draw.below(255)
        return ".".join([str(first), *(str(draw.below(256)) for _ in range(3))])
    if kind in NUMBERS:
        value += "0" * (attempt >= 32)
        if kind == "iban":
            new = _redrawn(value, draw, keep=2)
            return _with_account_check(new) if _with_account_check(value) == value else new
        if kind == "card":
            new = _redrawn(value, draw)
            return _with_check_digit(new) if _with_check_digit(value) == value else new
        code = SHORT_CODES.match(value, 1)
        return _redrawn(value, draw, keep=0 if value[0] != "+" else code.end() if code else 4)
    group = kind.removeprefix("given ")
    known = NAMES.get(group, "").split()
    if value in known and attempt == 0:
        order = sorted(STAND_INS[group].split(), key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        return order[known.index(value)]
    syllables = SYLLABLES[_script(value)]
    made = ("".join(syllables[draw.below(16)] for _ in range(3 + attempt // 4)) + ENDINGS.get(group, "")).capitalize()
    return made.upper() if value.isupper() and len(value) > 1 else made


def _spelled(kind: str, original: str, new: str) -> str:
    """``new`` with the separators of ``original``."""
    if kind not in NUMBERS:
        return new
    left = iter(new)
    return "".join(next(left) if c.isalnum() or c == "+" else c for c in original) + "".join(left)


def _found(text: Column) -> Column:
    @F.pandas_udf("array<struct<start: int, end: int, kind: string, value: string>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "kind", "value"), e)) for e in entities_of(t)] for t in texts], dtype=object)

    return find(text)


def _drawn(key: bytes) -> Column:
    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, key, a) for k, v, a in zip(kind, value, attempt)], dtype=object)

    return draw("kind", "value", "attempt")


def assign_surrogates(entities: DataFrame, key: bytes, max_attempts: int = 64) -> DataFrame:
    """A surrogate for every distinct entity (kind, value), none of them given twice.

    Returns kind, value and surrogate. An entity draws again while its surrogate belongs to
    an entity that drew earlier, to a smaller one of the same attempt, or is an original.
    """
    entities = cut_lineage(entities.distinct())
    open_, done = entities.withColumn("attempt", F.lit(0)), None
    for attempt in range(max_attempts):
        drawn = cut_lineage(open_.select("kind", "value", F.lit(attempt).alias("attempt")).select("kind", "value", _drawn(key).alias("surrogate")))
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("first"))
        free = first.join(entities.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        settled = cut_lineage(free.select("first.kind", "first.value", "surrogate"))
        done = settled if done is None else done.unionByName(settled)
        open_ = cut_lineage(open_.join(settled, ["kind", "value"], "left_anti"))
        if open_.isEmpty():
            return done
    raise ValueError(f"{open_.count()} entities found no free surrogate in {max_attempts} attempts")


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with personal data replaced.

    Returns ``row`` (the document as it was), ``text`` with surrogates and ``n_entities``.
    Texts without entities, empty and NULL texts stay as they are. The result depends on
    the entities and ``key`` alone, not on partitions or order.
    """
    found = cut_lineage(docs.select(document_key().alias("document"), _found(F.col("text")).alias("found")).where(F.size("found") > 0))
    each = found.distinct().select("document", F.explode("found").alias("e")).select("document", "e.*")
    names = assign_surrogates(each.select("kind", "value"), key)
    swaps = (each.join(names, ["kind", "value"]).groupBy("document")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "surrogate"))).alias("swaps")))

    @F.pandas_udf("string")
    def swap(texts: pd.Series, lists: pd.Series) -> pd.Series:
        out = []
        for text, swaps_ in zip(texts, lists):
            if swaps_ is not None:
                parts, at = [], 0
                for s in swaps_:
                    parts += [text[at:s["start"]], _spelled(s["kind"], text[s["start"]:s["end"]], s["surrogate"])]
                    at = s["end"]
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = docs.select(document_key().alias("document"), F.struct("*").alias("row")).join(swaps, "document", "left")
    return joined.select("row", swap("row.text", "swaps").alias("text"), F.coalesce(F.size("swaps"), F.lit(0)).alias("n_entities"))
