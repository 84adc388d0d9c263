"""Secrets in texts: known forms, and strings that do not compress next to sensitive words.

Known forms are assignments to names like ``password``, access key ids and long hexadecimal
strings. Other candidates are long strings of letters and digits that follow a sensitive word
closely. Each is compressed with a dictionary of common identifiers and of the text around
it, without copies of itself. Known content shrinks to a few bytes then; a string that needs
about as many bytes as random characters of its alphabet is new. Short names do not shrink
either, but their neighbouring characters tell them apart. What is left is reported, together
with the lines in which it goes on, and a private key as a whole, from marker to marker.
"""

from __future__ import annotations

import functools
import math
import random
import re
import string
from operator import add

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.tables import read_documents

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_NAMES = ("passw", "secret", "token", "api")
_ASSIGN_LENGTH = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Words after which a random string is likely a secret.
SENSITIVE = ("passw", "secret", "token", "apikey", "api_key", "api-key", "credential",
             "private_key", "private key", "bearer", "authorization")
_SENSITIVE = re.compile("|".join(map(re.escape, SENSITIVE)), re.IGNORECASE | re.ASCII)
_SHORTEST = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{_SHORTEST},}}")
#: Words and numbers, which do not end a wrapped value.
_PLAIN = re.compile(r"[A-Za-z]?[a-z]*|[A-Z]*|[0-9]*")
_REACH = 64
#: A line break, also an escaped one, with the quotes and signs that join a wrapped value.
_BREAK = r"""["'\x20\t+,;]*\\?(?:\\r)?(?:\\n|\r?\n)(?:\\[rn]|[\s"'#>*|])*"""
_NEXT_LINE = re.compile(_BREAK + r"""([A-Za-z0-9+/_=-]+)(?=["'\x20\t+,;)\]}]*(?:[\\\r\n]|\Z))""")
_KEY_MARK = re.compile(r"-{4,5}\x20?(BEGIN|END)\x20[A-Z0-9\x20]{0,40}PRIVATE\x20KEY"
                       r"(?:\x20BLOCK)?\x20?-{4,5}")
_KEY_LINES = re.compile(rf"(?:{_BREAK}(?:[A-Za-z-]+:\x20[^\\\n]*|[A-Za-z0-9+/=]{{16,}}))+")
_AROUND = 2048
#: Share of the bytes a random string needs, from which a candidate counts as new.
NOVELTY = 0.8

_ALPHABETS = (string.digits, "0123456789abcdef", "0123456789ABCDEF", string.ascii_lowercase,
              string.ascii_uppercase, string.ascii_uppercase + "234567",
              string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
              string.ascii_letters, string.ascii_letters + string.digits)
_SIGNS = "+/_=-"
#: Length from which the bytes of a random string are taken as proportional to its length.
_LONG = 4096

#: Bits for the second of two neighbouring characters in the names of program code, one
#: hexadecimal digit each: rows for the first character, columns for the second, both in the
#: order a-z, any digit, any sign.
_PAIR_BITS = (
    "7544975a5a6344b5b34366776a66 364747884593784695573a994855 "
    "386738835b4479279563589b7c65 4775268839a57847b65658897b42 "
    "584466798b955485732486757a73 4766447a2ac48738b4554a9a7b44 "
    "587727654a857467b44557998873 287728a849877738a564599b7a73 "
    "5645565a9a844235a543a6c6b5a7 4777298758577735873736887754 "
    "58662767489486778646685b7972 377527993b948836b854589d5a84 "
    "359728a94b963843b85656986a84 484335385a668646a843569b8a83 "
    "6644866a7a654254d3554657a995 387738875b949945a364589c4c74 "
    "67788a787a657687666708888865 3866275a3d765637b444678b5b84 "
    "695838854b7688559941598a6b84 486727943ca77857c455698a5982 "
    "5456456b5bb34374d3438ab8b948 2889189949994868b88896858855 "
    "3876478529967448b3578877aa63 583747a748975884a77385955924 "
    "665657886a955462974367685772 4877187849876857985888666355 "
    "5553449889888897a88889999813 4544446648754454843456599856 ").split()
_CLASSES = str.maketrans(string.ascii_uppercase + string.digits + _SIGNS,
                         string.ascii_lowercase + "0" * 10 + "-" * len(_SIGNS))
_CLASS_ORDER = string.ascii_lowercase + "0-"
_BITS = {a + b: int(bits, 16) + (math.log2(10) if b == "0" else 0)  # which digit it is
         for a, row in zip(_CLASS_ORDER, _PAIR_BITS)
         for b, bits in zip(_CLASS_ORDER, row)}
_FIRST_BITS = 5
#: Bits for a capital letter within a word of a name.
_CAPITAL_BITS = 3
_CAPITAL = re.compile(r"(?<=[a-z])[A-Z]")

IDENTIFIERS = (
    "account address authorization bearer client_id client_secret config configuration "
    "connection container credential credentials database default description development "
    "directory document endpoint environment example function https://www. identifier import "
    "interface localhost namespace parameter password_confirmation password_hash "
    "password_reset_token private_key production property public_key repository request "
    "response return secret_access_key secret_name self. service session staging string "
    "template timestamp token_endpoint token_type transaction undefined username value "
    "version 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ ").encode()

Span = tuple[int, int, int]  # start, number of the kind, end


def marginal_bytes(candidate: bytes, around: bytes) -> int:
    """Bytes that ``candidate`` adds when identifiers and the text around it are known."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + around,
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False,
                                        write_dict_id=False).compress
    return len(compress(candidate)) - len(compress(b""))


def alphabet(value: str) -> str:
    """The smallest usual alphabet that holds ``value``, with the signs that it uses."""
    signs = "".join(sign for sign in _SIGNS if sign in value.rstrip("="))
    plain = set(value).difference(_SIGNS)
    return next(a for a in _ALPHABETS if plain.issubset(a)) + signs


@functools.lru_cache(maxsize=10_000)
def random_bytes(characters: str, length: int) -> float:
    """Bytes that a random string of these characters adds when identifiers are known."""
    if length > _LONG:
        return random_bytes(characters, _LONG) * length / _LONG
    drawn = "".join(random.Random(length).choices(characters, k=length))
    return marginal_bytes(drawn.encode(), b"")


def is_name(value: str) -> bool:
    """Whether ``value`` is likelier a name or path than random characters."""
    classes = value.translate(_CLASSES)
    bits = (_FIRST_BITS + sum(map(_BITS.__getitem__, map(add, classes, classes[1:])))
            + _CAPITAL_BITS * len(_CAPITAL.findall(value)))
    return bits < len(value) * math.log2(len(alphabet(value)))


def _is_novel(text: str, start: int, end: int) -> bool:
    value = text[start:end]
    if value.isdigit() or is_name(value):
        return False
    # copies of the value itself say nothing about it, nor do parts of them at the edges
    reach = _AROUND + len(value)
    blank = " " * len(value)
    around = (text[max(0, start - reach):start].replace(value, blank)[-_AROUND:] + "\n"
              + text[end:end + reach].replace(value, blank)[:_AROUND])
    return marginal_bytes(value.encode(), around.encode()) >= (
        NOVELTY * random_bytes(alphabet(value), len(value)))


def _wrapped_end(text: str, start: int, end: int) -> int:
    """Where a value ends that may go on in the next lines.

    These are as long as the line before or novel themselves; a shorter rest ends the value.
    """
    while line := _NEXT_LINE.match(text, end):
        width, (start, stop) = end - start, line.span(1)
        if stop - start < min(width, _SHORTEST):
            return end if _PLAIN.fullmatch(line[1]) else stop
        if stop - start != width and not _is_novel(text, start, stop):
            break
        end = stop
    return end


def _private_keys(text: str) -> list[Span]:
    """Whole private keys; one without an end marker ends with its last line of key text."""
    marks = list(_KEY_MARK.finditer(text))
    found = []
    for mark, after in zip(marks, [*marks[1:], None]):
        if mark[1] == "BEGIN":
            last = after if after and after[1] == "END" else _KEY_LINES.match(text, mark.end())
            if last:
                found.append((mark.start(), 3, last.end()))
    return found


def _novel(text: str) -> list[Span]:
    found = _private_keys(text)
    if found:  # the rest is searched with blanks in their place
        ends = [0, *(end for *_, end in found)]
        text = "".join(text[a:start] + " " * (end - start)
                       for a, (start, _, end) in zip(ends, found)) + text[ends[-1]:]
    after = 0  # a run of characters is judged once, whatever the outcome
    for word in _SENSITIVE.finditer(text):
        for match in _CANDIDATE.finditer(text, max(word.end(), after), word.end() + _REACH):
            start, end = match.start(), _CANDIDATE.match(text, match.start()).end()
            if start < after:
                continue
            if not _is_novel(text, start, end):
                # names before the last sensitive word may hide a short value behind it
                *_, start = start, *(w.end() for w in _SENSITIVE.finditer(text, start, end))
                if start == match.start() or end - start < _SHORTEST or not _is_novel(
                        text, start, end):
                    after = end
                    continue
            after = _wrapped_end(text, start, end)
            found.append((start, 3, after))
    return found


def find_secrets(text: str) -> list[Span]:
    """All spans of a text by start, then kind, in code points with the end exclusive."""
    spans = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text)
                  if len(m[2]) >= _ASSIGN_LENGTH]
    if any(word in lower for word in SENSITIVE):
        spans += _novel(text)
    return sorted(spans)


def redacted(text: str, mark: str = "[secret]") -> str:
    """The text with each run of overlapping spans replaced by ``mark``."""
    parts, at, after = [], 0, -1
    for start, _, end in find_secrets(text):
        if start >= after:
            parts += [text[at:start], mark]
        at = after = max(after, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: str | Column) -> Column:
    """``array<struct<kind, start, end>>`` of a text column; empty for null and empty texts."""
    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[{"kind": KINDS[k], "start": start, "end": end}
                          for start, k, end in find_secrets(t.as_py() or "")] for t in texts],
                        pa.list_(kind))
    return scan(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a mark, and ``n_chars`` brought in line.

    All rows and columns stay; null texts stay null.
    """
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redacted(t) for t in texts.to_pylist()],
                        pa.string())
    cleaned = docs.withColumn("text", redact("text"))
    return (cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            if "n_chars" in docs.columns else cleaned)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every whole text of ``documents``."""
    found = read_documents(spark, folder).select(
        F.col("doc_id").cast("long"), secret_spans("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"), count("novel").alias("n_novel"))
