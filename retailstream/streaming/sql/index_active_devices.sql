SELECT log_date, mid, log_hour, uid, ar, ba, ch, md, os, vc, ts FROM $first_startups
