"""Digests of common long licences' published texts, from `licenses.compute_license_digests`.

Each line has the SPDX identifier, followed by the prefix, size and SHA-256 of the canonical form. A
licence with an appendix is listed with and without it.
"""

_DIGESTS = """
Apache-2.0 apacheli 7432 e45838575bdbaef609ffe27fcfcce597c7fd1290f28180063d23a3478f2e8d52
Apache-2.0 apacheli 8277 ae6fa8131db5a670f863b11a557d1a2265fe2acd69a4bbc404534a3fe12c09e5
Artistic-1.0-Perl theartis 4834 8fd4ff462883b2cc52f840794156f799cba3e6b3150dc1466f949e84a3e65bcb
BSD-3-Clause redistri 1145 6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567
CC0-1.0 creative 5601 6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea
GFDL-1.2-only gnufreed 16212 7e1bd8b55f8bc8f0f2ecb39e2f7eadd5eb7831c62436af47a131371bb36341c4
GFDL-1.3-only gnufreed 18262 067bb8b671053e4991a22adc5b048fbfa83b87be23da3df993d6066d41ce6d0e
GPL-1.0-only gnugener 7718 c66088b91160191e7385cfdfa719a4b768055d08da566bc57a6c52f3e9c193ed
GPL-1.0-only gnugener 9555 7f3c0794eb7c63148d4d26a3a0ecb2a6280d36a9cc875e3bed186cada30b9816
GPL-2.0-only gnugener 11918 689ce8dd05c36fbae768f658e8d238849116781bbb44092ce2ee54d71317edd3
GPL-2.0-only gnugener 13994 b28334170238073bd8fdf4cc564c48ea5d7ad8400c2031b93fa0eec8c64fa5df
GPL-3.0-only gnugener 25708 4a66b51925aae6e6f1e1001be41c491cb283d0c8560c1fa6a6449fd3f1fa2ac8
GPL-3.0-only gnugener 27675 92640957075a156967fbafbc096cabd9b10c7fc380d223867c87772ff9d63ab9
LGPL-2.0-only gnulibra 18347 4181e8f1d848d3163a045269d2dbb761273e650c259136fe75c313dd04cdb804
LGPL-2.0-only gnulibra 19863 9dfdb0b8bce7b28a0988dd9b11a6b36b21d8233df3c6cbfa7ed0c19279a5a805
LGPL-2.1-only gnulesse 19234 a8262776326b0f3c0a5fb82c28ca00742955719a1bba807d5307c5728990aa26
LGPL-2.1-only gnulesse 20748 d5d4dafdc1c2b2b6bbd3414812fa21cf2fa7221717262b896531928a85493528
LGPL-3.0-only gnulesse 5855 ae613a6779f5dfe17c9470c6aeb78993ddbf8e5cd3fd7afeb50fb910fc249625
MPL-1.1 mozillap 18625 2d088cb4c70038c0163c8f2144e4a2d8330b407979d1ac22aea96acac473762d
MPL-2.0 mozillap 11903 133ff2b7bc59513eb365722c4332a129b43cbafbbdf32bb88b7abfaa60d2a70b
"""

LONG_LICENSE_DIGESTS = [
    (spdx_id, prefix, int(size), digest)
    for spdx_id, prefix, size, digest in map(str.split, _DIGESTS.strip().splitlines())
]
