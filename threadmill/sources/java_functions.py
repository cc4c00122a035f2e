"""Functions implemented in Java because they access the cluster's file systems inside a task or in bulk.

The sources in ``java/`` are compiled on first use with Janino, which Spark bundles for code generation, so no build
step or JDK is required. Because of Janino's limitations, they avoid lambdas, generic type arguments and
try-with-resources.
"""

import io
import threading
import zipfile
from functools import cache
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession

from threadmill.sources.filesystem import (
    create_file,
    get_hadoop_configuration,
    qualify_path,
    require_folder,
)
from threadmill.workspace import new_scratch_path

_JAVA_SOURCES = ("Storage", "FolderLister", "FileAssembler", "SevenZipUnpacker")
_compile_lock = threading.Lock()


@cache
def _compile_java_sources(spark: SparkSession) -> JavaObject:
    """Compile the sources, distribute them to the executors as a JAR, and return their class loader."""
    loader = spark._jsc.getClass().getClassLoader()
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        for source in _JAVA_SOURCES:
            compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
            compiler.setParentClassLoader(loader)
            compiler.setTargetVersion(8)
            compiler.cook(
                resources.files(__package__)
                .joinpath("java", f"{source}.java")
                .read_text("utf-8")
            )
            for class_name, bytecode in compiler.getBytecodes().items():
                jar.writestr(class_name.replace(".", "/") + ".class", bytecode)
            loader = compiler.getClassLoader()
    jar_path = qualify_path(spark, new_scratch_path(spark, "functions") + ".jar")
    create_file(spark, jar_path, jar_buffer.getvalue())
    spark._jsc.addJar(spark._jvm.org.apache.hadoop.fs.Path(jar_path).toUri().toString())
    return loader


def _new_java_instance(spark: SparkSession, class_name: str) -> JavaObject:
    """Instantiate the class in ``java/<class_name>.java`` with the session's current Hadoop configuration."""
    with _compile_lock:
        constructor = (
            _compile_java_sources(spark)
            .loadClass(f"threadmill.sources.{class_name}")
            .getConstructors()[0]
        )
    constructor_args = spark.sparkContext._gateway.new_array(spark._jvm.Object, 1)
    constructor_args[0] = get_hadoop_configuration(spark)
    return constructor.newInstance(constructor_args)


def call_java(spark: SparkSession, class_name: str, *args: Column) -> Column:
    """Apply a Java UDF to each row without registering it in the session."""
    java_udf = _new_java_instance(spark, class_name).asFunction()
    return Column(
        java_udf.apply(spark._jvm.PythonUtils.toSeq([arg._jc for arg in args]))
    )


def list_files(
    spark: SparkSession, root: str, depth: int, name_pattern: str
) -> dict[str, int]:
    """Map qualified path to size for files ``depth`` levels under ``root`` whose names match the given regex."""
    require_folder(spark, root)
    entries = (
        _new_java_instance(spark, "FolderLister")
        .list(qualify_path(spark, root), depth, name_pattern)
        .split("\0")[:-1]
    )
    return {
        path: int(size) for size, _, path in (entry.partition(" ") for entry in entries)
    }
