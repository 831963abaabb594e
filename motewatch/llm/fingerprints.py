"""Order MinHash fingerprints, in built-in SQL only.

After Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). The k-mers of a text are numbered by occurrence, so repeats count. Each slot of a signature
takes the few least of them under its own permutation, puts these back into text order and hashes
the tuple. Two texts agree in a slot only if they hold the same k-mers in the same order, so unlike
plain MinHash the signature notices moved and repeated passages.

The permutations are rotations of one hash. One sort then serves all slots, and a text of n units
takes time n log n.

A run too long to be a word, as in Chinese, base 64 or minified code, gives a unit at each of its
characters: the few characters from there on. An edit then changes only the units around it. Single
characters would not do, since long unrelated texts hold much the same pairs of them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from motewatch.llm.documents import let

# Regular expressions for what lies between the units of a text.
WORD_DELIMITER = r"\s+"
CHARACTER_DELIMITER = ""

# A longer unit is replaced by all its stretches of six characters.
_MAX_WORD_LENGTH = 20
_CHAR_NGRAM_PATTERN = r"(?s)(?=(.{6}))."

# A k-mer is one long: its hash, and below that its place in the text.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """``slots`` tuples of ``tuple_size`` k-mers, each of ``k`` words or characters."""

    k: int = 2
    tuple_size: int = 2
    slots: int = 64
    units: str = WORD_DELIMITER

    def signature(self, text: Column) -> Column:
        """An array of ``slots`` ints. A text of fewer than ``k`` units, or none, is one k-mer."""
        units = let(split(coalesce(text, lit("")), self.units), _split_long_tokens)
        kmers = let(units, self._kmers)
        ring = sort_array(let(sort_array(kmers), _numbered))
        pivots = [
            ((slot << 64) // self.slots - (1 << 63)) & ~_POSITION_MASK
            for slot in range(self.slots)
        ]
        rotations = array(*(lit(pivot).cast("long") for pivot in pivots))
        return let(
            ring, lambda ring: transform(rotations, lambda at: self._slot(ring, at))
        )

    def _kmers(self, units: Column) -> Column:
        def kmer(place: Column) -> Column:
            return _pack_hash_and_position(
                xxhash64(*(get(units, place + at) for at in range(self.k))), place
            )

        return transform(sequence(lit(0), greatest(size(units) - self.k, lit(0))), kmer)

    def _slot(self, ring: Column, pivot: Column) -> Column:
        """The hash of the k-mers that follow ``pivot`` on the ring of hashes, in text order."""

        def chosen(first: Column) -> Column:
            least = array(
                *(ring[(first + at) % size(ring)] for at in range(self.tuple_size))
            )
            in_order = sort_array(
                transform(
                    least,
                    lambda one: array(
                        one.bitwiseAND(_POSITION_MASK), _extract_hash(one)
                    ),
                )
            )
            return F.hash(transform(in_order, lambda placed: placed[1]))

        return let(count_below(ring, pivot), chosen)


def fingerprint_documents(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add each text's ``signature``. Equal texts get equal ones, and a null text that of ''."""
    return docs.withColumn("signature", sketch.signature(col("text")))


def signature_similarity(left: Column, right: Column) -> Column:
    """The share of slots in which two signatures agree. It falls as the edit distance grows."""
    agreeing = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda agrees: agrees
    )
    return size(agreeing) / size(left)


def signature_to_hex(signature: Column) -> Column:
    """A signature as text, with eight hexadecimal digits per slot."""
    digits = transform(
        signature, lambda slot: lpad(F.hex(slot.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return lower(array_join(digits, ""))


def count_below(ascending: Column, value: Column) -> Column:
    """How many elements of a sorted array are less than ``value``, by binary search."""

    def advance(count: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return when(
            get(ascending, count + stride - 1) < value, count + stride
        ).otherwise(count)

    highest = log2(size(ascending) + 1).cast("int")
    return aggregate(sequence(highest, lit(0), lit(-1)), lit(0), advance)


def _split_long_tokens(units: Column) -> Column:
    """Put overlapping stretches in the place of each unit that is too long to be a word."""

    def is_long(unit: Column) -> Column:
        return length(unit) > _MAX_WORD_LENGTH

    def parts(unit: Column) -> Column:
        stretches = regexp_extract_all(unit, lit(_CHAR_NGRAM_PATTERN), 1)
        return when(is_long(unit), stretches).otherwise(array(unit))

    return when(exists(units, is_long), flatten(transform(units, parts))).otherwise(
        units
    )


def _numbered(kmers: Column) -> Column:
    """Hash each repeat of a k-mer anew with its occurrence number. Sorting has lined them up."""

    def number(kmer: Column, index: Column) -> Column:
        occurrence = index - count_below(kmers, _extract_hash(kmer))
        renamed = _pack_hash_and_position(
            xxhash64(_extract_hash(kmer), occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )
        return when(get(kmers, index - 1) >= _extract_hash(kmer), renamed).otherwise(
            kmer
        )

    return transform(kmers, number)


def _pack_hash_and_position(hashed: Column, place: Column) -> Column:
    return _extract_hash(hashed).bitwiseOR(place)


def _extract_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)
