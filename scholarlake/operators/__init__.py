"""DataFrame-to-DataFrame operators. None of them runs an action except the
sinks in ``storage`` and ``export`` and the model fits in ``ml``."""
