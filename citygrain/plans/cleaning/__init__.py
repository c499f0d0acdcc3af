"""Raw-to-silver transformations, one function per source.

Strings are compared and copied without normalization, and rows are not deduplicated: in these
sources a duplicate row is as likely to be a second lot, tree or opening slot as a data error.
"""
