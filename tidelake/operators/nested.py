"""Reshaping of nested data: struct promotion, explosion and breadth-first flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quoted column reference, safe for names holding dots or hyphens."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def computed_once(df: DataFrame, expr: Column, alias: str, keep) -> DataFrame:
    """``keep`` columns plus ``expr`` as ``alias``, computed exactly once per row.

    Spark pushes a filter below the projection that computes the columns it
    reads, copying the expression into the filter; for a JSON parse or a
    whole-line rewrite that doubles the work. The value is produced through
    a one-element ``explode`` instead: a filter on a generated column stays
    above the generator, so the expression is evaluated once, after any
    repartitioning below it.
    """
    return df.select(*[col(c) for c in keep], F.explode(F.array(expr)).alias(alias))


def project_columns(df: DataFrame, columns) -> DataFrame:
    """Keep exactly ``columns``, in that order."""
    return df.select(*[col(c) for c in columns])


def promote_structs(df: DataFrame, structs, keep=()) -> DataFrame:
    """Lift the children of each struct in ``structs`` to top level, without a prefix, then ``keep``."""
    lifted = []
    for s in structs:
        dtype = df.schema[s].dataType
        lifted += [col(s).getField(f.name).alias(f.name) for f in dtype.fields]
    return df.select(*lifted, *[col(c) for c in keep])


def flatten_struct(df: DataFrame, name: str, sep: str = "_") -> DataFrame:
    """Replace struct ``name`` by ``name<sep>child`` columns appended at the end."""
    dtype = df.schema[name].dataType
    children = [col(name).getField(f.name).alias(name + sep + f.name) for f in dtype.fields]
    existing = set(df.columns) - {name}
    for f in dtype.fields:
        if name + sep + f.name in existing:
            raise ValueError(f"flattening {name!r} would create a second column {name + sep + f.name!r}")
    return df.select(*[col(c) for c in df.columns if c != name], *children)


def explode_array(df: DataFrame, name: str) -> DataFrame:
    """One row per element of array ``name``, in place; a null or empty array keeps one row with null."""
    return df.select(*[F.explode_outer(col(c)).alias(c) if c == name else col(c) for c in df.columns])


def _is_complex(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StructType, T.ArrayType))


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten every struct and array, breadth first.

    Repeatedly takes the leftmost struct or array column: a struct is
    replaced by ``parent<sep>child`` columns appended at the end, an array
    is exploded in place (keeping one row when null or empty). So top-level
    scalars come first, then the leaves one level down, and so on; sibling
    arrays multiply rows. Maps are left as they are.

    The column order is worked out on the schema alone; the plan gets one
    projection per array explosion plus a final one, however many structs
    there are. Two columns that would get the same name raise ValueError.
    """
    cols: list[tuple[str, Column, T.DataType]] = [(f.name, col(f.name), f.dataType) for f in df.schema.fields]
    while True:
        idx = next((i for i, (_, _, t) in enumerate(cols) if _is_complex(t)), None)
        if idx is None:
            break
        name, expr, dtype = cols[idx]
        if isinstance(dtype, T.StructType):
            del cols[idx]
            taken = {n for n, _, _ in cols}
            for f in dtype.fields:
                child = name + sep + f.name
                if child in taken:
                    raise ValueError(f"flattening {name!r} would create a second column {child!r}")
                taken.add(child)
                cols.append((child, expr.getField(f.name), f.dataType))
        else:
            df = df.select(*[(F.explode_outer(c) if i == idx else c).alias(n) for i, (n, c, _) in enumerate(cols)])
            cols = [(f.name, col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(*[c.alias(n) for n, c, _ in cols])


def flattened_names(schema: T.StructType, sep: str = "_") -> list[str]:
    """Column names ``flatten`` gives for ``schema``, without building a plan."""
    cols: list[tuple[str, T.DataType]] = [(f.name, f.dataType) for f in schema.fields]
    while True:
        idx = next((i for i, (_, t) in enumerate(cols) if _is_complex(t)), None)
        if idx is None:
            return [n for n, _ in cols]
        name, dtype = cols[idx]
        if isinstance(dtype, T.StructType):
            del cols[idx]
            cols += [(name + sep + f.name, f.dataType) for f in dtype.fields]
        else:
            cols[idx] = (name, dtype.elementType)


def flattened_fields(schema: T.StructType, sep: str = "_") -> list[T.StructField]:
    """Fields ``flatten`` gives for ``schema`` (names and types), without building a plan."""
    cols: list[tuple[str, T.DataType]] = [(f.name, f.dataType) for f in schema.fields]
    while True:
        idx = next((i for i, (_, t) in enumerate(cols) if _is_complex(t)), None)
        if idx is None:
            return [T.StructField(n, t) for n, t in cols]
        name, dtype = cols[idx]
        if isinstance(dtype, T.StructType):
            del cols[idx]
            cols += [(name + sep + f.name, f.dataType) for f in dtype.fields]
        else:
            cols[idx] = (name, dtype.elementType)
