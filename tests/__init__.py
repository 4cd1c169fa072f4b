"""Library test suite. Tests that use sample tables read them from the directory set in ``TEST_DATA_DIR``."""
