"""Column expressions: document ids and windows, text clean-up, documents."""
from marketlake.functions.ids import (
    IdWindow,
    id_seconds,
    id_timestamp,
    is_well_formed_id,
    make_document_id,
    timestamp_literal,
    window_bounds,
)

__all__ = [
    "IdWindow",
    "id_seconds",
    "is_well_formed_id",
    "make_document_id",
    "timestamp_literal",
]
