"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Each operator takes a DataFrame and the names of its input columns. Unless its docstring says otherwise:

- all input rows and columns are preserved, with the output columns appended;
- an input column with the same name as an output column is overwritten, and no other names are reserved;
- null text is treated as an empty string, and each text is processed whole, using memory proportional to its length;
- duplicate rows are preserved and get identical results, and empty input produces empty output.
"""
