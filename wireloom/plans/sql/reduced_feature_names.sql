-- Fragment: the names of the 12 reduced features.
'log_packet_count', 'duration', 'bytes_per_second', 'syn_ratio', 'ack_ratio', 'rst_ratio',
'fin_ratio', 'ttl_mean', 'ttl_std', 'window_std', 'sack_present', 'is_burst'
