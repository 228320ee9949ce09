"""The shop's rules as DataFrame -> DataFrame functions."""
