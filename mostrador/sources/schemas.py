"""Declared schemas for all sources. Nothing here is inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SALE_DETAIL_FIELDS = dict(
    cliente_id=STRING,
    juego_id=STRING,
    plataforma=STRING,
    precio=MONEY,
    cantidad=INT,
    metodo_pago=STRING,
    vendedor=STRING,
)

SALES_SCHEMA = build_schema(venta_id=STRING, fecha=STRING, **_SALE_DETAIL_FIELDS)
TILL_MESSAGES_SCHEMA = build_schema(
    venta_id=STRING,
    ts=TIMESTAMP_NTZ,
    recibido=TIMESTAMP_NTZ,
    tienda=STRING,
    **_SALE_DETAIL_FIELDS,
)
CUSTOMERS_SCHEMA = build_schema(
    cliente_id=STRING,
    nombre=STRING,
    edad=INT,
    genero=STRING,
    distrito=STRING,
    email=STRING,
    fecha_registro=DATE,
    nivel_membresia=STRING,
)
CATALOG_SCHEMA = build_schema(
    juego_id=STRING,
    titulo=STRING,
    categoria=STRING,
    plataformas=STRING_ARRAY,
    precio_base=MONEY,
    desarrollador=STRING,
    publicador=STRING,
    anio_lanzamiento=LONG,
    pegi=LONG,
    descripcion=STRING,
    tags=STRING_ARRAY,
)
REVIEWS_SCHEMA = build_schema(
    resena_id=STRING,
    juego_id=STRING,
    cliente_id=STRING,
    puntuacion=LONG,
    titulo=STRING,
    comentario=STRING,
    fecha=STRING,
    util_votos=LONG,
    verificada=BooleanType(),
)
LOG_LINES_SCHEMA = build_schema(num_linea=LONG, linea=STRING)
STOCK_FILES_SCHEMA = build_schema(archivo=STRING, contenido=STRING)
DELIVERIES_SCHEMA = build_schema(
    entrega_id=LONG,
    fuente=STRING,
    archivo=STRING,
    recibido=TIMESTAMP_NTZ,
    contenido=STRING,
)

SOURCE_SCHEMAS = {
    "ventas": SALES_SCHEMA,
    "clientes": CUSTOMERS_SCHEMA,
    "catalogo_juegos": CATALOG_SCHEMA,
    "resenas": REVIEWS_SCHEMA,
    "logs_tienda": LOG_LINES_SCHEMA,
    "inventario": STOCK_FILES_SCHEMA,
    "ventas_tpv": TILL_MESSAGES_SCHEMA,
    "entregas": DELIVERIES_SCHEMA,
}

# Fields that a raw file must contain to be usable, for each CSV or JSON source.
REQUIRED_FIELDS = {
    "ventas": ("venta_id", "precio"),
    "clientes": ("cliente_id",),
    "catalogo_juegos": ("juego_id", "titulo", "categoria", "precio_base"),
    "resenas": ("juego_id", "puntuacion"),
}

# Shared customer ID used at the point of sale for all walk-in customers.
WALK_IN_ACCOUNT = "C000000000"

# PII that jobs must not write outside the raw landing directory.
PII_COLUMNS = ("email",)
