SELECT * FROM {{mart_otp_summary}} WHERE dt IS NOT NULL
