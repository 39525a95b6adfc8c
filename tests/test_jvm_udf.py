"""A Java UDF class registered for SQL, in its own Spark process (the jar must be on its classpath)."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
import textwrap

import pyspark
import pytest

JAVA_SOURCE = """
public class PlusOne implements org.apache.spark.sql.api.java.UDF1<Integer, Integer> {
    public Integer call(Integer x) { return x == null ? null : x + 1; }
}
"""


@pytest.mark.skipif(shutil.which("javac") is None or shutil.which("jar") is None, reason="needs a JDK")
def test_java_udf_in_sql(tmp_out):
    jars = os.path.join(os.path.dirname(pyspark.__file__), "jars", "*")
    src = os.path.join(tmp_out, "PlusOne.java")
    with open(src, "w") as fh:
        fh.write(JAVA_SOURCE)
    subprocess.run(["javac", "-cp", jars, "-d", tmp_out, src], check=True, timeout=300)
    jar = os.path.join(tmp_out, "plusone.jar")
    subprocess.run(["jar", "cf", jar, "-C", tmp_out, "PlusOne.class"], check=True, timeout=120)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession, types as T
        from rivulet.operators.udfs import jvm_udf
        spark = (SparkSession.builder.master("local[1]").config("spark.jars", {jar!r})
                 .config("spark.ui.enabled", "false").getOrCreate())
        jvm_udf(spark, "plus_one", "PlusOne", T.IntegerType())
        print("RESULT", spark.sql("SELECT plus_one(41) AS a, plus_one(NULL) AS b").first())
        spark.stop()
    """)
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    assert "RESULT Row(a=42, b=None)" in out.stdout, out.stderr[-2000:]
