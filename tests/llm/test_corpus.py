from contextvars import copy_context

from grantmill.llm.corpus import workspace

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_overlapping_workspaces_restore_session_config(spark, configure):
    configure({SHUFFLE_CLEANUP_KEY: "false"})
    (first, first_context), (second, second_context) = (
        (workspace(spark), copy_context()) for _ in range(2)
    )
    first_context.run(first.__enter__)
    second_context.run(second.__enter__)
    first_context.run(first.__exit__, None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    second_context.run(second.__exit__, None, None, None)
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
