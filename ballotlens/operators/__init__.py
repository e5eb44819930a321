"""DataFrame -> DataFrame operators of the turnout build and its reports."""
