"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator with its own general interface; ``jobs`` holds
the ready-made jobs ``run_*(spark, data_dir)`` over a folder of tables.
Nothing else in the library depends on this subpackage.
"""
