"""Column expressions that read Parquet footer schemas on executors via Hadoop file systems.

Spark has no built-in function for this, and Python cannot open every path that Spark can. The
expression therefore calls the Java Parquet reader with the session's Hadoop configuration and
credentials.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_extract

_JAVA_STRING_CLASS = "java.lang.String"
_PARQUET_METADATA_PACKAGE = "org.apache.parquet.hadoop.metadata"


def read_footer_schema(spark: SparkSession, uri: Column) -> Column:
    """Return the Parquet schema string of the file at each URI, without reading data pages."""
    builder = _JavaCallBuilder(spark)
    java_uri = builder.static(
        "java.net.URI", "create", "java.net.URI", builder.string(uri)
    )
    footer = builder.static(
        "org.apache.parquet.hadoop.ParquetFileReader",
        "readFooter",
        f"{_PARQUET_METADATA_PACKAGE}.ParquetMetadata",
        builder.file_system_settings(),
        builder.new("org.apache.hadoop.fs.Path", java_uri),
    )
    metadata = builder.method(
        footer, "getFileMetaData", f"{_PARQUET_METADATA_PACKAGE}.FileMetaData"
    )
    return builder.text(
        builder.method(metadata, "getSchema", "org.apache.parquet.schema.MessageType")
    )


def extract_parquet_type(schema: Column, column_name: str) -> Column:
    """Extract a top-level column's Parquet declaration without its field ID; empty if absent."""
    declaration = rf"\w+ \S+ \Q{column_name}\E(?: \(.*\))?"
    return regexp_extract(schema, rf"(?m)^  ({declaration})(?: = -?\d+)?(?:;| \{{)$", 1)


class _JavaCallBuilder:
    """Builds Catalyst expressions that call Java on executors, with explicit return types."""

    def __init__(self, spark: SparkSession):
        self.spark, self.jvm = spark, spark._jvm
        self.sql = self.jvm.org.apache.spark.sql
        self.expressions = self.sql.catalyst.expressions

    def file_system_settings(self) -> JavaObject:
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        serializable_conf = self.jvm.org.apache.spark.util.SerializableConfiguration(
            hadoop_conf
        )
        literal = self.expressions.Literal.fromObject(serializable_conf)
        return self.method(literal, "value", "org.apache.hadoop.conf.Configuration")

    def string(self, column: Column) -> JavaObject:
        return self.method(
            self.spark._jsparkSession.expression(column._jc),
            "toString",
            _JAVA_STRING_CLASS,
        )

    def text(self, value: JavaObject) -> Column:
        serializers = self.sql.catalyst.SerializerBuildHelper
        string_expr = serializers.createSerializerForString(
            self.method(value, "toString", _JAVA_STRING_CLASS)
        )
        return Column(self.sql.classic.ExpressionUtils.column(string_expr))

    def method(
        self, target: JavaObject, method_name: str, return_type: str
    ) -> JavaObject:
        expr_args = target, method_name, self._type(return_type), *self._arguments()
        return self.expressions.objects.Invoke(*expr_args, True, True)

    def static(
        self,
        class_name: str,
        method_name: str,
        return_type: str,
        *arguments: JavaObject,
    ) -> JavaObject:
        expr_args = (
            self._class(class_name),
            self._type(return_type),
            method_name,
            *self._arguments(*arguments),
        )
        return self.expressions.objects.StaticInvoke(
            *expr_args, True, True, self._nothing()
        )

    def new(self, class_name: str, *arguments: JavaObject) -> JavaObject:
        expr_args = (
            self._class(class_name),
            *self._arguments(*arguments),
            self._type(class_name),
        )
        return self.expressions.objects.NewInstance(*expr_args, self._nothing())

    def _arguments(self, *values: JavaObject) -> tuple:
        """Return the arguments, empty input types (no type checks) and ``propagateNull=True``."""
        return (
            self.jvm.PythonUtils.toSeq(list(values)),
            self.jvm.PythonUtils.toSeq([]),
            True,
        )

    def _class(self, class_name: str) -> JavaObject:
        return self.jvm.java.lang.Class.forName(class_name)

    def _type(self, class_name: str) -> JavaObject:
        return self.sql.types.ObjectType(self._class(class_name))

    def _nothing(self) -> JavaObject:
        return self.jvm.scala.Option.empty()
