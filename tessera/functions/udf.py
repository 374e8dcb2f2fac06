"""User functions: Python row functions, Python table functions published to SQL, JVM functions.

* ``python_tokenizer`` wraps a user function ``line -> iterable of tokens`` (declared element
  type) as a tokenizer. It runs as an Arrow-batched Python UDF returning one array per line, so
  explode and the counts after it stay in the JVM.
* ``register_python_table_function`` publishes a tokenizer under a name as a table function, so SQL
  (and any language with a Spark session) can call it: ``LATERAL name(line)``.
* ``register_jvm_tokenizer`` compiles (once) and registers a Java ``UDF1<String, String[]>``;
  the function runs inside the executor JVM with no Python worker at all.
* ``register_jvm_aggregate`` publishes a Java ``Aggregator`` over lines of text under a name.
"""

from __future__ import annotations

import os
import shutil
import subprocess
import tempfile
from collections.abc import Callable, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from tessera.functions.tokenize import Tokenizer
from tessera.session import local_path, scratch_path

JVM_SOURCE_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "jvm")
LETTER_RUNS_CLASS = "tessera.jvm.LetterRuns"
LONGEST_WORDS_CLASS = "tessera.jvm.LongestWords"


def python_tokenizer(
    fn: Callable[[str], Iterable], element_type: DataType | str = StringType(), name: str = "python"
) -> Tokenizer:
    """A Tokenizer that applies ``fn`` to every line (NULL lines give no tokens)."""

    def tokens_of(line):
        return [] if line is None else list(fn(line))

    udf = F.udf(tokens_of, ArrayType(element_type) if isinstance(element_type, DataType) else f"array<{element_type}>",
                useArrow=True)
    return Tokenizer(name, lambda line: udf(line))


def register_python_table_function(spark: SparkSession, name: str, fn: Callable[[str], Iterable[str]]) -> None:
    """Publish ``fn`` as the SQL table function ``name(line)`` returning (pos int, token string).

    Python returns one array per line, through the row function ``name_array``, and Spark makes the
    rows: a Python UDTF would send a result table of its own for every line.
    """

    def tokens_of(line):
        return [] if line is None else list(fn(line))

    # Without Arrow a worker holds the tokens of 100 lines at a time, not of 10,000.
    spark.udf.register(f"{name}_array", F.udf(tokens_of, "array<string>", useArrow=False))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(line STRING) RETURNS TABLE (pos INT, token STRING) "
        f"RETURN SELECT pos + 1, col FROM posexplode(`{name}_array`(line))"
    )


def _compile_jar(spark: SparkSession) -> str:
    """Compile the bundled Java sources into a jar in a fresh scratch folder and return its path."""
    root = scratch_path(spark, "jvm-build")
    # javac needs a local folder; ADD JAR then ships the jar from the driver to every executor.
    build = local_path(root) if root.startswith(("file:", "/")) else tempfile.mkdtemp(prefix="tessera-jvm-")
    classes = os.path.join(build, "classes")
    os.makedirs(classes, exist_ok=True)
    # The running JVM knows where Spark's classes are, wherever the Python package came from.
    spark_jars = spark.sparkContext._jvm.java.lang.System.getProperty("java.class.path")
    sources = [os.path.join(JVM_SOURCE_DIR, f) for f in sorted(os.listdir(JVM_SOURCE_DIR)) if f.endswith(".java")]
    javac = shutil.which("javac")
    jar_tool = shutil.which("jar")
    if javac is None or jar_tool is None:
        raise RuntimeError("a JDK (javac and jar) is needed to build the JVM functions")
    subprocess.run([javac, "-cp", spark_jars, "-d", classes, *sources], check=True, capture_output=True)
    jar = os.path.join(build, "tessera-jvm.jar")
    subprocess.run([jar_tool, "cf", jar, "-C", classes, "."], check=True, capture_output=True)
    return jar


def _add_jar(spark: SparkSession, jar: str | None) -> None:
    """Ship ``jar`` to the executors, or one of the bundled sources, which is built once per session."""
    conf_key = "tessera.jvm.jar"
    if jar is None:
        jar = spark.conf.get(conf_key, None) or _compile_jar(spark)
        spark.conf.set(conf_key, jar)
    spark.sql(f"ADD JAR '{jar}'")


def register_jvm_aggregate(
    spark: SparkSession, name: str, class_name: str, *arguments: int | str, jar: str | None = None
) -> Callable[[Column], Column]:
    """Register a Java ``Aggregator`` of strings as the aggregate function ``name``, for SQL and Python.

    ``arguments`` go to the class's constructor. Returns a ``Column -> Column`` for ``agg``. ``jar``
    is as in ``register_jvm_tokenizer``.
    """
    _add_jar(spark, jar)
    jvm = spark.sparkContext._jvm
    values = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(arguments))
    for i, value in enumerate(arguments):
        values[i] = value
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    aggregator = loader.loadClass(class_name).getConstructors()[0].newInstance(values)
    function = jvm.org.apache.spark.sql.functions.udaf(aggregator, jvm.org.apache.spark.sql.Encoders.STRING())
    spark._jsparkSession.udf().register(name, function)
    return call(name)


def register_jvm_tokenizer(
    spark: SparkSession, name: str = "letter_runs", class_name: str = LETTER_RUNS_CLASS, jar: str | None = None
) -> Tokenizer:
    """Register the JVM function ``name`` from ``class_name`` and return it as a Tokenizer.

    ``jar`` names a built jar holding the class (shipped to executors by ``ADD JAR``). Without it
    the bundled sources are compiled once per session.
    """
    _add_jar(spark, jar)
    spark.udf.registerJavaFunction(name, class_name, ArrayType(StringType()))
    return Tokenizer(f"jvm:{name}", lambda line: F.call_function(name, line))


def jvm_function_available(spark: SparkSession, class_name: str = LETTER_RUNS_CLASS) -> bool:
    """True when ``class_name`` can be loaded by the session's class loader."""
    try:
        loader = spark.sparkContext._jvm.java.lang.Thread.currentThread().getContextClassLoader()
        spark.sparkContext._jvm.java.lang.Class.forName(class_name, False, loader)
        return True
    except Exception:
        return False


def python_function_available(spark: SparkSession, name: str) -> bool:
    return spark.catalog.functionExists(name)


def call(name: str) -> Callable[[Column], Column]:
    """A ``Column -> Column`` calling the registered function ``name``."""
    return lambda c: F.call_function(name, c)
