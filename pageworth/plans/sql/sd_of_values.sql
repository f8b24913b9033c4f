-- Expression: the sample standard deviation of visit_value, without rounding noise.
if(stddev_samp(visit_value) < 1e-9, 0, stddev_samp(visit_value))
