"""Split JSON documents of any size into their array elements without parsing them.

The scanner reads one chunk at a time and inspects only quotes, brackets and commas. The rest of a
document is its *skeleton*: the text with the contents of each array directly under the root
replaced by that array's number. The document is valid JSON if and only if the skeleton and all
elements are valid, which Spark checks in parallel.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKELETON_ARRAY_NO = 0

_BYTES_AT_ONCE = 2**20
_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_IS_STRUCTURAL_BYTE = np.array([byte in b'"{}[],' for byte in range(256)])
_DEPTH_DELTA = np.array([(byte in b"{[") - (byte in b"}]") for byte in range(256)])


def split_documents(chunks_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``array_no``, ``element_no`` and ``text`` for each element and skeleton.

    Array and element numbers are 1-based; a skeleton's ``array_no`` is `SKELETON_ARRAY_NO`.
    ``chunks_df`` has a ``file_id`` and a binary ``chunk``. A file's chunks must be contiguous and
    in order within one partition. A file with a null chunk has a null skeleton.
    """
    schema = "file_id bigint, array_no bigint, element_no bigint, text binary"
    parts_df = chunks_df.select("file_id", "chunk").mapInArrow(_split_batches, schema)
    return parts_df.withColumn("text", parts_df["text"].cast("string"))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        *id_columns, texts = zip(*records)
        columns = [
            *(pa.array(column, pa.int64()) for column in id_columns),
            pa.array(texts, "binary"),
        ]
        return pa.record_batch(columns, ["file_id", "array_no", "element_no", "text"])

    rows = (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    buffer, buffered_bytes = [], 0
    for file_id, file_rows in groupby(rows, itemgetter(0)):
        for part in _iter_document_parts(_buffer_chunks(map(itemgetter(1), file_rows))):
            buffer.append((file_id, *part))
            buffered_bytes += len(part[-1] or b"") + 32
            if buffered_bytes >= _BYTES_AT_ONCE:
                yield to_record_batch(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield to_record_batch(buffer)


def _buffer_chunks(chunks: Iterable[bytes | None]) -> Iterator[bytes]:
    """Merge small chunks for efficient scanning, without splitting an escape sequence."""
    buffer = bytearray()
    for chunk in chunks:
        if chunk is None:
            return
        buffer += chunk
        if len(buffer) >= _BYTES_AT_ONCE and not buffer.endswith(b"\\"):
            yield bytes(buffer)
            buffer.clear()
    yield bytes(buffer)


def _iter_document_parts(
    chunks: Iterable[bytes],
) -> Iterator[tuple[int, int, bytes | None]]:
    skeleton, element = [], []
    depth = quote_count = array_no = element_no = 0
    for chunk in chunks:
        byte_values = np.frombuffer(_ESCAPE_PATTERN.sub(b"__", chunk), np.uint8)
        offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[byte_values])
        is_quote = byte_values[offsets] == ord('"')
        offsets = offsets[~is_quote & ((quote_count + is_quote.cumsum()) % 2 == 0)]
        depth_deltas = _DEPTH_DELTA[byte_values[offsets]]
        # Select the brackets and commas that belong to direct children of the root.
        is_child_delimiter = depth + depth_deltas.cumsum() + (depth_deltas < 0) == 2
        depth = depth + depth_deltas.sum()
        quote_count = quote_count + is_quote.sum()

        start = 0
        for offset in offsets[is_child_delimiter].tolist():
            if chunk[offset] == ord("["):
                array_no, element_no = array_no + 1, 1
                skeleton.append(b"%s[%d" % (chunk[start:offset], array_no))
                start = offset + 1
            elif element_no:
                text = b"".join([*element, chunk[start:offset]])
                has_next = chunk[offset] == ord(",")
                if has_next or element_no > 1 or text.strip(b" \t\r\n"):
                    yield array_no, element_no, text
                element = []
                element_no = has_next * (element_no + 1)
                start = offset + has_next
        (element if element_no else skeleton).append(chunk[start:])
    yield SKELETON_ARRAY_NO, 0, b"".join(skeleton) if skeleton else None
