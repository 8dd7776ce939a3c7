"""Operators that turn raw documents and web pages into training data for language models.

The rest of the library does not import this package. Unlike the other packages, most of this one
runs Python on the executors, which must have NumPy, pandas, PyArrow and xxhash installed. The
package's own code is shipped to the executors.
"""
