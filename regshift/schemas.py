"""Declared schemas of the legacy registry, the allow-list feed and the target.

Legacy ("source") tables keep their text RUTs: '0', '00000000' and '' are
different values there. Target tables store the canonical integer RUT.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Legacy registry.
USUARIO = _schema(
    ("rut", S), ("nom1", S), ("nom2", S), ("apep", S), ("apem", S),
    ("fecha_ini", D), ("fecha_fin", D), ("id_tipo_us", L),
)
DISPOSITIVO_USUARIO = _schema(
    ("serial", S), ("rut", S), ("id_estado", L), ("id_marca", L), ("id_tipo_disp", L),
)
MACS = _schema(("mac", S), ("serial", S), ("id_tipo_int", L))
TIPO_USUARIO = _schema(("nombre", S), ("id", L))
TIPO_DISPOSITIVO = _schema(("id", L), ("nombre", S))
MARCA = _schema(("id", L), ("nombre", S))
ESTADO = _schema(("id", L), ("nombre", S))
TIPO_INTERFAZ = _schema(("id_tipo_int", L), ("nom_tipo_int", S))

# Allow-list files, one row per line as read.
FEED_LINE = _schema(("file_name", S), ("line_no", L), ("line", S))

# Target database.
TARGET_USUARIO = _schema(
    ("id", L), ("fechainicio", D), ("fechatermino", D), ("rut", L),
    ("idtipousuario", L), ("idestadousuario", L),
)
TARGET_EQUIPO = _schema(
    ("id", L), ("nombreequipo", S), ("idtipodispositivo", L), ("idestado", L), ("idmarca", L),
)
TARGET_USUARIOSEQUIPOS = _schema(("id", L), ("idequipo", L), ("idusuario", L))
TARGET_MACS = _schema(("id", L), ("tipointerfaz", S), ("mac", S), ("iddispositivo", L))
TARGET_DIMENSION = _schema(("table_name", S), ("id", L), ("label", S), ("nombre", S))
TARGET_TIPO = _schema(("id", L), ("tipo", S))
TARGET_MARCA = _schema(("id", L), ("marca", S))
TARGET_ESTADO = _schema(("id", L), ("descripcion", S), ("nombre", S))

# A per-MAC allow-list entry.
ALLOW_LIST = _schema(("mac", S), ("hostname", S))

TABLES: dict[str, T.StructType] = {
    "usuario": USUARIO,
    "dispositivo_usuario": DISPOSITIVO_USUARIO,
    "macs": MACS,
    "tipo_usuario": TIPO_USUARIO,
    "tipo_dispositivo": TIPO_DISPOSITIVO,
    "marca": MARCA,
    "estado": ESTADO,
    "tipo_interfaz": TIPO_INTERFAZ,
    "feed_line": FEED_LINE,
    "target_macs": TARGET_MACS,
    "target_usuario": TARGET_USUARIO,
    "target_usuariosequipos": TARGET_USUARIOSEQUIPOS,
    "target_equipo": TARGET_EQUIPO,
    "target_dimension": TARGET_DIMENSION,
}

# The nine tables of a migrated target, parents before children.
TARGET_TABLES: dict[str, T.StructType] = {
    "tipousuario": TARGET_TIPO,
    "tipodispositivo": TARGET_TIPO,
    "marca": TARGET_MARCA,
    "estadodispositivo": TARGET_ESTADO,
    "estadousuario": TARGET_ESTADO,
    "usuario": TARGET_USUARIO,
    "equipo": TARGET_EQUIPO,
    "usuariosequipos": TARGET_USUARIOSEQUIPOS,
    "macs": TARGET_MACS,
}
