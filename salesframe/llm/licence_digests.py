"""Digests of complete licence texts in canonical form, by SPDX identifier.

Each line holds the SHA-256 digest of ``licences.canonical``, the form's length and its
first three letters.  A licence has a line for each published wording (with and without
its appendix, by address of the publisher) under each title it usually bears, and for
the text without a title.  If the canonical form changes, all digests have to be made anew.
"""

COMPLETE = {
    "0BSD": """
25a274d52b3014d9bd64e0f3362fd279ac1655f163d5c518f6b9f6c43354802c 590 per
843df9be100ab21a2776200c2594361c829160bb555f44ab1bcdc07b87066bee 595 0bs
f38aedecac85ae79851af5211392df2702a91471a6a23f70ea0d4975f725c796 598 lic
a5e99b323820200eb72d036d2c0d8abad94d6fac84db4fbab57efe38412235f4 599 the
3d7b7ce2a6e224f3ce2c959b8b26ed63938ae9ac89a1a93812c66acfe9971516 603 0bs
667ea4d364c04bd4a8d59da59b987e191023f745bb84a046e4ca0a07d51934bc 603 lic
ccacebf753d9c0ebad0d57b3ee7bbdf0e84d9e25a72567680eaef4ee940256f8 607 lic
5c6dd2680292a4d082875d7c36af5c2652bb260b209dfc5124224ec9efb9c67e 607 the
13101d756311d211a4f4fbab269e8d0dd650dcbd535284ca127050b37135c9ec 610 per
54643a31416c8580fedbfcb2a7715e66c400a262adcbad165fbe1c9671a3003c 611 bsd
eaa76322326842de4fe22c69379f39fcf08617a4f5aa0a949f55f7a0737f7f19 611 lic
9c842909bcc85365ba7f0d106fccdc3af51784431076174588a9832837ebf153 614 bsd
135f996b0799264a94667b307181b4e708ac75af3dd183e62a37bd0555cbf0cc 614 zer
9bd541ae37c5a720167ec5fa21c3d346592b4eff4ace52eb191c41542933a2c9 615 0bs
5d611810d30651e612ae5e302de2bf2855f364432d863b93fc9bff85d01f633b 615 lic
d6195b6db14ee68de51a98e74a548e4789f97dffe5c60b21388e3c3b45310a4e 615 the
708f105435d1fd87f8aeec563d33b157a42880f8c3b126ccacac3f1c6a10bf6e 618 lic
1bdbc957c885a5c51313e67d3ec5cf4ceb0b9dd4436c36823bb40904831458b6 618 the
2e4de97efa7efd764a45a074c4727a1dc5099e89958477e790004c8e4fa2dd5f 618 the
39940ee96cfc4ad10916b4d3d0cd7421ef7624fcf0751d448987405ca979812e 619 bsd
ff90d42ce0af8a66485f60303228d3fad4d82bdf32d336b80a8d88eeac4525ef 619 lic
222f0b7523f61cb76724f46a1a585a4414ea90c5da33cb1bbe05c212db7c6dcd 619 the
bb6e1e3c849bc1c562633b0d3969fefccb9cdaa721266a989e14038c696f2473 622 lic
eed42c9b7116970ed1dda8a3ba9dbf00f5961cc3d15468e36c12fbb91519993a 622 lic
73cc912aff95701950f4eb5687d890f9c66088596585db476febcce9606333a5 623 0bs
16bd0ee5137244dc137426641fd8dca94e72477fe8d7c8e093aa617fe3bca79f 623 lic
aec07a09abdaa9d235be1364b3ffd9f2955a017712b5ee017a529618761ae789 623 lic
898e036e2d1820931567cdbc98331ea78580c9348382254da6b44434622ac34a 623 the
2365914862394d736b8d00b16f7a6a417a41556ee649fb7316129d49fb138838 626 lic
d849a048a48c9972d684ae13b4e6555a3d1d37354008588d988ce007e846887c 626 lic
7003ac5fe34288077d1107e0c661784a64c1fb92000c1f3d093897a67097338c 627 lic
c66183fe320a314519549ea9dea0710327194b28c94f52e86135f66e31444c9a 627 lic
2829d345301307d644167d773d9587d164b2d01cdecfdeaefb2afe8d528e444d 627 the
99657f8a2c4732363e2c034d38089f942abf994d83b055a4f5e6ad55f803194c 631 bsd
b4a8aa70ee0dcedfd927f00e342caf05aa10c7ccdbc732688701a997f6582c33 631 lic
f41b01da876d22c00ea1902f6d511c1f5a11dc946913fa7df885d5edbd3a1f35 631 lic
71a667015989c0c38bf139824455c6c27c1fd1b72bcb8e74e4b42d6d5450a34d 634 bsd
aef6e1f689f0dda6bf4a9c7097ebc1d61605998d86a827b4e24fe63908d6dbf0 634 zer
2a85af1bf0c7be09ee26cc53ddc75f4ac11407b1b32c917cbbdc61a6062d22b8 635 lic
daf4488cd18ffe51ddbeeff9893c88687a16ecd34b7d9220a352839f3a213a85 635 the
0ae7b6de0d8480a49779e3b92e026e3dbeb3eac100443f183438526a337a4724 638 the
b8fe31562d3150c25e0d594c7002170058ba3c9bbd5589d4703172e2d9ed4434 638 the
df351f34142d073f0d3d53c7a558cfb26282393fd620aef1e8541d7fb2ecd159 639 bsd
e30fd49f9ff360e087878a14deade924c52584b410c25ab5d1452b6e3f620925 639 lic
8707766235cf0256cc6e89a4b3a3bd02df12ba07741b3871a5d8ac8ea4f38ebf 642 lic
afa1e994988239f10ee22c9bfaaaecc27d207e82c2df4a856821246f6aeda367 642 lic
dca741bbac76e0a80916740f37dc95f3173089efdaaaa14cc0ef3059fc1dfadf 643 lic
a4e35bedc49923e2ea916750ab28c99f4349b3d083399a99216d5f04144d80ba 643 the
6ecfa22ad98a7c038459bedbda68ebb5b22d11deece5567af3b9e22b52744da1 646 lic
fbdde8d72e8b78b0866b953e1fe18486a7c1aba8ec6d748f16dcc6bf75105a2f 646 lic
e4cfcded53a08b63b838ab876886d6c2528463162b35ac38fa7720462de90327 647 lic
212ec4df9b175ea33f7a6f2f2ecba79b4e067f5921ce922c026373baee515738 651 lic
""",
    "Apache-2.0": """
7a46cf4a5d56898d746584f4fe57bdf571d600a8f39d21063431d88929f803c7 501 lic
c40235f98e8998f2e4f5fc5131b16fb3c6c5f8ce252d3e6e08daf233725c2073 502 lic
571fd2d6942387a96249b7b4e02a213240b6404d22081ce1f73a9b1ca85a6b07 528 apa
dfb11198400532b4f305d6de1101f4a4c4fb6ca0cf69686b401f9c97e428b15d 529 apa
d9fe211089c2132237cee118e2f1a7a3eeee0bc0c68216c559e343102c58cd96 8713 ter
2e349068b1767ce16c09b3a0a7df25513df42a4881a97a2a0de3ecac55c2ce0a 8741 ter
67e6c9864a42fc797b7f0244a9e5402dbe5d51fd1cbfdbca4f454f8892ab077d 8782 apa
e31ac59f164ccf53aa974b50f93c9ea55654552a7beb0de32efa0ddda78b04a9 8783 apa
0b8c1a9e0ec99ab3b27e123e667fe4843df4dd7e6c667ccdc634dd6878c5dd6c 8810 apa
536268a29a0159e67af17c6e67180c66dd3d63b55f1de711e05c122be8002289 8811 apa
e7c5260ee7e187aa32deaf9fe84733b5dbe1dd1f3c36f232c49799c716b73570 8863 apa
6366c4fe55cd4a3d37bfe3798a0b5d7cb972fd18662663ce3bd50855a8e6dd50 8864 apa
c7104523952060493e991206663250aa11fa65e90ed0333cf77dbd62951d905d 9757 ter
a8d79b7e8197c7f128866b38ff8cce55d84713badce0ac9a63521bbd1435fbd0 9758 ter
e9653af3ea2451e09943fd25004fb790c5c445256e276a8c0172f0a44c13da0b 9797 ter
7cdcbf1754ccb19bd7d6e742b8e48db33780980bf214f264d664992305828a81 9798 ter
4580e5390400d27df89edd0617548ac0e66eaa029f6e07cf98aac9cd100b3a37 9826 apa
3420cffbc5a189344e1877fb60e7273e53d7e783559abf595c291da52ded4de1 9828 apa
187c402153b548a50043deb016b0e4436cbb7e9e0157b4b8920ea8e4431a2896 9838 apa
ef4a9742da70ef2b4998541697f1e9a42400019161c1553585df4b58a60f898b 9840 apa
84ed161685d232dab5187a7a7101279668d583e8fcead2d41433e4fd4a1dbe68 9866 apa
94ab2db69513be8875470e3a4d39d5a437c91da93f172411d69d7552938f539a 9868 apa
efb071c2af3a7875f6f09f9d95b24cdff4cd3692a39865db853cd72737a2aa95 9878 apa
0543aac1a2910c97418b2be8a25017ce8e2f761a9cdff7c2e79414d19009ea7c 9880 apa
""",
    "Artistic-1.0-Perl": """
e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2 5833 the
""",
    "BSD-2-Clause": """
032f33a9fad178d38ba062bc5f6e47fde5eb48f13d4c8895fe1360e806c83a69 1173 red
62b0ba38fdf727673d9b42d634f21ff346d41b4e41c1ea44ed26ff0e9231f25a 1177 bsd
3299e7dbd102b19f2e78ff8c7e46f3f1a75ab72655e7c599f6f26552b6fe5cbb 1181 lic
5ef9c56942349e54fb2d2d53a11ac1e8f7d67513645f1d8418c5af459c8bbfc6 1181 the
85b4e5f84a49be2c956e295ef3eb7be6d41833526b71640c432e94bc4157f8b7 1185 bsd
3322143cc5bf9fa1a4c9cc01c1e1f7c1e6c1748e967ae11b0b813b2495d92381 1185 lic
1e8beb20e5d244cde2ddfbfff79d49700819c27986edd8a17f43d1f6a19c60cb 1186 bsd
188bd9cc3ad97113c2c024737cf075e5b986c949d7fdeb96602953934056d1eb 1189 fre
9e46b1078866148b1b1117e4189d6d7d22fb204aacab11c2afa5b911f7f7d4d8 1189 lic
6cc862c1f361bc6eecca63caf3b4ec6670825d4917e73700c8557ea444b19e48 1189 the
1efb41a16d1b779aca4ae4c9772a1c50ede85277aeb1a5b3a755a1968002c2f0 1190 the
601682f7a71f40f0b8b2250e697537359e9419b2e4fb192bc63ef6fa2d84d5c1 1193 lic
986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74 1193 red
fef68b99c5ac3f0d74e029777c39416fcf12fb3c420a0bce6e67df24bcd6581c 1193 the
68001b44eae225e01d97b7266119a42353f7e48bfc566d095f8464d123638127 1194 2 c
eddcfdfb771f61c172f95c7ecd254d9c71d0a17a25bd31d82a815e6dfed10825 1194 bsd
34a9f7f0254bffb4b1eaf5d1fdb6eafa33ed76c9e56a4bd072b31717d054fe81 1194 lic
8834af0c73ed33b37877c9802e794cc5ada000b26e9d35a3bc44759cb74087a7 1196 sim
587d9a15f6c4c51cc556e8c7bd9cf38fd35ebafbe3647d4ecf09bc8ecd8126bb 1197 bsd
3f6b9a3d02f4596dec1d1b54efcbde0f80e413611667c1e8461ff2bf66f48aa9 1197 lic
d5388da3947eb7c2fdcc0d556e3724f9e21f44fb53d956e17c355251c320753c 1197 lic
a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30 1197 red
64661b07fb66fef5f13131b37b9878156d435916137d5e6c9eccc625fa7c756e 1198 lic
4383e33424fc6aa46640f80aec019015d6f40e9da46cef735cb4c8a917c63da1 1198 the
63687f05641fcdce6271283681f274cc8a332f079f56c35c61cd9bef0e1c63e6 1198 the
072ddac3515815b0f5a094cd3854a4ace4437efd97194af1d70191034c3d9edc 1200 the
3f8ae7623631df610cf7fdb5cde2da20d65e35b6ad9fe875bebb58eca33707cf 1201 bsd
7aef9af6c782d3654a8b17fa1a284d2518e56b8d44b5ebff8c73660b00a3686e 1201 lic
a190fb3f4b711cb47adf3d1105c561129942ca9f12fa0ce4269117d6eab81480 1201 lic
2481c9c559da8fa6ed110c91729da2dc5430c4ec09bbb4534c843857204ba4aa 1201 the
3082de74b1983b54243039581f9dd99ff0dc299b62671c41cfea0840d2c8df6d 1202 lic
ef5f366b745242c6e08d3a5546fb845d2a8266445dac28d749a979a0a4fc821f 1202 lic
6443d1ca6c35a70554f09b462883743ee4103e30e274235bb304973ee93cbe0c 1204 lic
1d9bf53e362cd41e62a1d922d2efde16a95fc52b7f8a3be9bf871b5cabc6fb45 1205 bsd
e74f02edf06350e22d771b60d0580c53e28783fd12eda06abd03dab1348bc9d9 1205 bsd
81ee6cbd7db7920deb1bc485d7b578850bbd15705cee5809b02845d1456738b6 1205 lic
994178f43ec862b2a739e04302deca416ac1886efedb9ac0aec50ad60d7347f6 1205 lic
b74c984efb0b8bd933639a15bfa8b33fa6d125c78d72e9a8045a5decc0fd090b 1205 the
22a603ae7ca12ed32433ab981867da4735f74eae59e3da680b1fae36412f6288 1206 bsd
ba10e6e983176559c3c098576cf3a0d629ff303aad38db76144053856bcda4f4 1206 lic
d2ee81adac4de6c899bd3b667419fc05264995bd0409b7c7356b974529ef887a 1206 lic
76dba4c80eb39b91f32b5fe03a22a84c769589fdb07adadcede373be4a0e8bba 1208 lic
bc1e385eb5d19c6613b84fb0a516cbaef80caefb192cf62a0c520c07f0fcab07 1209 bsd
103c98ea1dcdfdbeeec27381a3e18ee35543712a782539739ec6a31d25bc28bd 1209 fre
0784656c4846a1f95a0e0b2f104bc894a5ee9760d265e5489eb004e9385d5971 1209 lic
c1dfad2ac541b4a7dd8c9645990385387efdcca420b18c7d5b93dc2372dc447d 1209 lic
39a218d326b053017477f11ba35cee9d26fdac59f5656824e14e35aad6ac5ace 1209 the
a7d64a61eacb47de27afa109242182e4293e5638a84d84def381917aa93bcfda 1209 the
d873404919cbc71e0a715d0f2bd267ca90c83465f70b71f472cd8bdf28e56585 1210 bsd
481577c679c522f9ad115ce29e2a8f9197239ee9fb07d51bf698536f8c4d95fc 1210 the
cd9b30ab197f107db04da00f4378e43d4fd8ee50988ed680ff3fed81106cb1a8 1213 fre
9da96173b818dbf948be00585af292b273a2363d143e68ff7269f08129d8e2f6 1213 lic
aab736e849698473f4342ecd464c770da32fba53f5fec04026420f5206ba5284 1213 lic
bb9f83902b0401a2c009f8afc710a13700cae8fd4ed70eb1f10ed5b40a4e54e7 1213 lic
2745cc0a63b844cf79449cfeb9dbecb681f38d964a1341225821c2b2e836d0d0 1213 the
fabf0106e2b07315f2e3cc72018823cb8969fe394dbda80959a994b6da622249 1213 the
142d228cbf13919f7252309714bfbfc893faffda1e9ce26e9498084a3d127107 1214 2 c
23d7258e25bd67982ccec4b5bfc05631a20f8ee5bd5fe7eb70694c100aae88d2 1214 bsd
74b543a6706697ebd1244ecd2dd319c3312c69f149514e9bc43df9143c165b33 1214 lic
724fc886a0391728ad2286d0f8b753f9f95e7b1fe1410363884698a809917e9a 1214 the
dfb735646da984cb814b2aab18aef097d6e575950073bd82353f618e44014642 1216 sim
6f9783c584576cd64e0904d3975fcd3f0b53275c13d79e0d4a497247e8e0eeda 1217 lic
7b873495fcf82c3a56fb172e2fa918c1644e21ffa5a759ba2c511bb0a53ba7b3 1217 lic
cdbcb2c6611aeea9e5031bd118d8d69ba22b196f1bdb7dc1ccd507682f516363 1217 lic
e00fca8455d04575c52a22ed9dcfa1b932c048d5384664f0a6c39121607f9ee8 1217 lic
b1d8ac32a0f9ee0c345484a173ebd37acddbebf76e97e0e460e636ff90b346e8 1217 the
b0b40a4d00b28fd8e72012bcc6d902d43016e0ea2c731164405e009b7f63d31d 1218 2 c
447686a56472ea2e9713ca89034ee666e6646bd1a33eba38690cb875708663e2 1218 bsd
516830fd14d85928a0ae5fce5dde1c5db4513d85875524d851f9b7edee2f31da 1218 lic
d14520fc5ea40da2f4fb04e1955ea39bcbd3b13f334bbcef0d329b32124c1835 1218 lic
2e9901df2d3cdd9b2ad2d0541a98d0ffe16ec6a54494b7837b493c08b3bde071 1218 the
e90608a663ae638023eb95a6ae359f7b6b865e6237fa832c48500c4e1af035b9 1218 the
b265945940ccdc41492a8c56728fe75bfaf767b67d176e33b2649c7dcf426893 1220 sim
11ec916eac82380be6b3d091aa6a98571180ae1fb0312516878ddc9ebd7bbf32 1220 the
123679d6feadffa8c951b31ba4ebf56423005f144ce1312ba4fb8478db0aaf04 1221 lic
5b0f4467c220ca419554d47f27c9e422c3f295a2d8bca3687013039381fb7f53 1221 lic
7c1c6b86d3e5f64d99241d6ce704953e827bbbc62b32996baafa1d2746e27079 1221 lic
75cab91aaf0ecd7322be00adc5b5e618080313930e4a1299812298f1ad94b130 1222 lic
e4a7d0d5566282dab8b4ffcc44a8acb93bd3e74bdd421b4b37a9b61ff9257a3f 1222 lic
effb0b668d8fa33979b55f97c784215930d7f3671c30ca4dc4311835a63a5988 1222 lic
2c570d136b858b0a4d090e301862eacb53fb1ae2743462bf3b89e602191665f7 1222 the
f9c0de945db946a0b06e8587a80b1b35b3f3e48a0f63cb64860eb4e433d32c7b 1222 the
576ac0bdc8eaf80953e8c904c2924b14166b7863b503fa73d14db37b2c0d1b21 1224 lic
7f5d2c72cb2d2d51609adc1fff82fcee645ad3f4500f3330cac3337580115438 1224 the
b02d799e391838a73a0ccc75692ba88eafccab18abbd5f907e855d22048655d4 1225 bsd
c2590b133d8a27d0e354a9e0bbf97feed8fbaaa3a10eb6e889e45329c000e99b 1225 lic
0889affe685733e027d265c7808bd1df55162d6bdac93eb5fea50af0578ecfa9 1226 lic
3fdad086c3991a447d9bad854f15bc0042f837c7b9a364a6cb3359076e370d4c 1226 lic
98ccf3d71436446280894f81b7390fe8e54425e52cb7e97d3439621d6fa9abc5 1226 lic
c1a2fe5dee97d349906d983c4bc01e18a22b1a19d1135814d1b162be278819db 1226 lic
2bd03d31f0d54429f1a729761c32c37d62a0eb6577f0f2f8e6f2287ef6c72a1c 1228 lic
2f7d1e4adeba0b09db6fef0e919ae741425a576e7c244c5a6d915e75180d9f4c 1228 lic
33903615089fdb3ab02696d1bd92eb9580c2c7a0e0c8714aa95b0dfc1dcdb89c 1229 bsd
6d2eab5c73e74746043aa758fbe1ddda3f8883b94bdf64b9cd8eff093b132891 1229 the
16a32879c9b43aa3dcb2915128ab639fc5b568399e9860d30aef92a27b63f52e 1230 lic
6f5d214341259ffad178795792df54f2e5cc6808b0fce341eaecb516157736da 1230 lic
5051f757344d64be4c76acfd1d9ea527f50c4d5dc6a6575e7e8284c8b7f29318 1232 lic
e4db0fe24a6363433103070e0132b0c8ae63c2e31fb1352b09780e859426d52c 1233 lic
5329623786338032444e1e42b5200a849c1cc0941fc6847f3671e0fb77c5e093 1233 the
4260e0786f64210ced0a32cf347104d67d50e4e95a62f24c65fe49d421048832 1237 lic
fc61be8c476133c2a0ade9d0caa6657a70bc4aefd653aba470e16b0d5bc28c30 1237 lic
bd992a02d7069b8d296999e5ed2fd58ee9d4251a7d72677ad80013eb9dd0828d 1241 lic
""",
    "BSD-3-Clause": """
21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651 1361 red
99d086500153495bb1f5c5a70c463628224cbbdb86ba06b05d9c2e77d2a9f34a 1365 bsd
73feb31490a548fffea3ca885d004b301c365fcc65c4aea9f36d0ad80025fd77 1369 lic
98c6cca778e89a1f42acff47dfb0967d469f68f6daab99dfbbb70993ec9ed1de 1369 the
6cd2ec4c1707d264427cffd6a4120fb4ce726f221152e3e5c63f8b57d2e1693e 1373 bsd
a4c20873fe60380e56bd061f4ef1e66f65a5975333ed3d216e84d0822ac65e65 1373 lic
44edd7374ec383b2ab98b7c8dfce2cb1384dd703eac04d9230f6a02164c8aab3 1374 bsd
86ba7f9236efb0f777ee95f44dd4a463f339ff59233fe4c2194031f8c4b78224 1377 bsd
fdcfd583e91408cfcf5d0c9929dcd93bb9449958bddbfbd4e067e950fdc73af3 1377 lic
6dd35bce98db3fa45a370b235b582cdcb2284ef2507066048a386c572223f19a 1377 new
72b1a06b1bd5bde36392094bf4e5144c7a25fe215c30d421928fae268dec4a73 1377 the
37311fae1258fdb57555b653e3a94eac7a53ec0f91a24e83ad60604508a251bd 1378 the
53075742228962c7ea381b8242c64602fa32e7b8f52facb6d13ee4f9c596ddfa 1380 red
efafdf2c3b2b011a2460db9edf7bd2397548395ca6d54dca042f1763b4fc7337 1381 lic
8604f05715282a03395883d1d7914af0db87a549b46531cb4297d2888fe3739e 1381 rev
9bfb5508857021c9a5dd5d7ec8c2485175fb0d076e0cb3f3be7caf2336eeea8f 1381 the
ba3fe6695ea662bd71a3943bc6275ee1d77741b0457a2d97ae9bccbd0c107d7f 1381 the
2932b3a9cde14d92689ea32ffaa4802d182664626e56440cd63686a1482cab70 1382 3 c
69fcedb70fd1930cb5d773bb71eb605a3aec6362c678302194666d60ca468f71 1382 bsd
f528face37458d0be8a766b626f6ea1bcc62cab19b074f07d1b80a4664042549 1382 lic
8e5a0986e48de9a9780181128f05245ba36db947f0bc06d5d3141902aea6918e 1382 mod
856e950fe7f063ae540c36575e10da9f200b68995c892d69b4816d71177bfa76 1384 bsd
762df3e9661ef00b4765c1fa5a14fa59942df2124eb4017870da9850ca825966 1385 lic
d53f47eac0aaba33bbd3135d0567cab1610627f5ae313255fc04c58ba1ea5719 1385 lic
f35b0565f3b3468d7aa04d2dec4d0bdf187e3696d10d5f2650a97210d6d5e539 1385 lic
e9a93b10637e17e813057fc02553b616f1dd67c9c0b26a5b7ea0488fdc0b431c 1385 the
8aa02fc9080dc1400772e8829e6fed558f6b6a51fbf0097d51a10d3e02671aec 1386 lic
9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2 1386 red
07a142a094fc422e4560fcce5344df5d7af8c9fe5c4420e6b44fa5bb398240b1 1386 the
1b9c2fc92ea32d1c705d689163d6e1783efd910af0262514c4185cad11fefe75 1386 the
9cd680d56db42f3a510ba3089570ba3abf28066291ae57ecf32e4d67e6527310 1386 the
a01ee158cf53221f587142bbe18be8182bc7413a73f07f2c778d384032e90b16 1388 lic
577702ee50c889039a610d29572a4168f2c9e1f7ddbf02f257fa571ea614c590 1388 the
2739df67bbfe90291bf573ed40735da549c85005fc01163fbba62b4b7efb5b8f 1389 lic
6d0f0bb76927c7d6efcacf1ef2777ee9031659fbc5805af068ec33866a9cccbb 1389 lic
f86cc4fde34de826065b256ab45ad1e7d5adf91818f3aa75f2e3c7e7e341cf62 1389 lic
be5e787f08cab6c97fc8059c9b15828f66696e5614f328ec18efdc6a75c3f429 1390 bsd
2296a97432a0d0b628deebbaa1ec58081bd44baad277ce8801353cf5c854ef00 1390 lic
77059ffa77ba9fcdaebc491bd578c789216f41f84ee42418d24b535c0b3b5a3f 1390 lic
c9dcfc5415415efe95eb4a6d4a3bf56282861fb89e5cac9f4f933c9d1613428e 1390 lic
5a6e7ec0b1ac1e224277a8a6d5cd7691ea38298b0308b87a7a2e539d020ed1e0 1392 bsd
9b125faa2fc093aa4a66135253b6fd1864f47398f1ea2b373a92615c056b0454 1392 lic
36fdcbfc8124635e7071d0ed2271bd9cac0cf975002801d50571c15dd8465554 1393 bsd
5989ccb6bf65a522d8351e765e91bc2bb9db4de16a9063f0f62d010f61f49bf5 1393 lic
6473b5d18683e99128496789f6a6aed82ee014009c62cadea23a6e5064e24f13 1394 lic
7240541bf5a87b7b037a1fac1aa462598e99ac661260e2778f4ed3e4d950941a 1394 lic
7458bc61c1c5ae52bdb1eb7bb781094721ca5028d14a8267c12aec717f1be175 1394 lic
86625614215c3d0a63e31d89b2b9700f88789742bf89c1b88867f190ee5bf4c7 1394 lic
7cc120b2f4ea3e460e967a9dbc9991631255457b48c8e9609ad9a659e804d31d 1394 the
f7fe03c76a769d4b741f6b1e6a9afaff393603b400067f681065239dc8cfc501 1396 bsd
b4dca74d14119bcec0203ac0b5b576387334388d4ca0606bc94f15c752b7a862 1396 lic
afc81ee99a150bf9ad976d1b4b3bae3ec8fb30e82c7f9ec18d0048b070d2ebc8 1396 new
6f922c6cb2a22faa1c3d9be59103bf5dc2942321f1c76cc3b6f0772aa184826c 1396 the
76b173bb2a6492f7941f15493bc75af0a3afc02b9cde5cdc0cad10b180455932 1397 bsd
bc5155db602719f5c73bc30b7ce0ea505fc73060470f9948dd867cb35175934a 1397 bsd
10d063838fddc1ba2ee1926bdbbfce7a18240dd2b7cdcbdb23da054fad375630 1397 the
214aa9c28152d6d77e6bebfb4a7511e677f65fdaf94b0fe9c0bb580e0eaf8997 1398 bsd
14a7f88e6da4b6a8061b89daaa922350c8fc5fc4b7720d8a44fa33c060b422d0 1398 lic
c0cc80e9013aae3515c93cc07d3f8ea7593e5f8fb785020bb21f9b21a99672ed 1399 bsd
000d82821659368e41b9fe447659a3b6d6bc91e1e28ebf72041459a424c2d74b 1400 lic
49d4bc72a1ff6c779c3df162b67c048b3e6e670172f2d9240678059a3ea31474 1400 rev
4c01287765d4770188bcc961fc5046b414b09fa8b984d16021bbf024247187d1 1400 the
e947f48a296d2c5c811b21a5b8e606713964dc0908e74c4ab8331e19733b09c8 1400 the
f57dfe6b2efee31dd50aee0b4e4abf6ebef5c367fc22989c9586f979c2aef14c 1401 3 c
f94931e221f919e6cec5ca99e0ea7da1912b2c7d805cdaee8baf508c248bc1af 1401 bsd
82ffe988ea2c42f98a19502e043a95e8c6174f5ff5dd0cf3abec9702ee390668 1401 lic
e4d34334d1e19820930122c7816c18f12fa68d9d4a2a6d91f53e4567cdb02167 1401 mod
289b40382dcf37f9e350445f47698c8b0b3c5adf82f1dbed8418fa089774f76b 1401 the
a09ce42009842b12c8f4e75625c2c3da03cccba6842847b4211b3d2fa0649279 1401 the
5852d2a8c80cb5dd4bbfce080bd4a497e1cff7c2b4dce3b98bbd5ee28dba6b9a 1402 bsd
d2fc033e9dcc4e8d69e2594a44b58ed2eb479727c3b137778ffef26d2fba86d9 1402 lic
d1ecc0a46c23dad7f9e13b19b877e5be7ec9d2b9bb05a2dfde2e47be83438590 1402 new
ceb36b0173297578925e297a5e163a7f0f988327f28c8eb9654153d4354b2598 1402 the
6581a3e96804fa6510a936e15ca5ad53c4f994f235bbf23572e80b3e37ff0bed 1403 the
19b99ad5cac1754175f2bdd3bbbd1383139e10c0c98811e487d41364447b8d27 1404 lic
1e572013a44e66f510f6eb7e530b7506b80953e49f8e6377e8c9b870ce27903d 1404 lic
dbb3ab077bafc69e8841b66565d060a1e249288523fc9735ab6601acb27fcb53 1404 lic
2d82b7c22e2794d29dfc211e6fc6bb017b0ffa4a23b09601ae422cce04d71936 1404 the
64135eda029f3bfacf557691c032c4f9b7277faee57bd977d19468fdb48afbcd 1405 lic
bef83defcd700aea8019848b4f10eecc333e24f5109530b2a306434f947ccfd4 1405 lic
ece3ea7d4a57967964ed173b7cb3b1e43e1f25cfcb191050a0e0fe789aafc899 1405 lic
2f48d0d55e52414a3a8d1c7c2d5e9bab385cbd98403f4da7e4fb31ad8caa88b8 1405 the
326c317935b3409d9750fd4ad5326ce15c9b75d313b4baf2cb9ff54accf8d903 1405 the
52708ae7496bad323efc341f2b977f4deecc250729644235974381dbffa10b45 1405 the
32359eb1d893e644e808f80c0d5ec121681f1ee585e9a3dd43f7b105915e7a48 1406 lic
27fc5566f50e542addd6ee6d6da5dd182a6d4e5ebc88b6b0967d2e0a98b5c319 1406 rev
0de6137222b9ec7f0d90540a931cb82f51d2b83884024969d763fa5835d1dec9 1406 the
3869a7eb34eade633338d788feeb4bab178a8f230053a14abe96d8e1fcee2046 1406 the
0c31f26da79530098d99f109c5e5c087b533d3212f08f3433169de29a180d282 1407 3 c
cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15 1407 bsd
24213d435f88cf68ea662cd5d67c632c4915f81765b537a46946b233ea2561d6 1407 lic
002ce4b8f1abc08327f935f87bf49584f7fc46fe8139a530cb4ce445fad613c6 1407 mod
6e0e700e66cf7d34a11f1e7d514e6d8275536a202afdeee9f352598412cdcc41 1408 lic
816d2b351a4025c4220e057ba006abcaa353e5c361e5937d939e645894f5d6e9 1408 lic
d41594b1de34f91f37b12092aac29956f401d2424bec75278fab793542379dab 1408 lic
60f6acfbcf269a3f7369a783a5c3af4d10febedff8e1eeb029f4caee7896a5e8 1409 lic
6d37956653b5dc1456be534724dd6aad7a5f638a43cd7d4e3ccea5225538efe7 1409 lic
75d7911ab5305c49f837dbf891a54b36fad3cc61dc3dd82c950c62e1785f5123 1409 lic
990c6289669292fe5441b579d3f6adf42b8a46057468c71779abbb846ac84f0a 1409 lic
bfb7247f75b4df055e7d529fab95be8a0a8ef40ed95848bdd1c3cf2bd5982181 1409 lic
106f64698d888413393da3617733302d1eba52df28b6193c6d4127852685c50d 1410 lic
75843a6a67c53f6abda8dcc9d9a87542872648385f017977ccf939789358826c 1410 lic
9375a7b99a78e9526674b5810c69d23f64f1bb092d886a4e830084e70c24e8cd 1410 lic
1e4a464802639618038e0848d3e4d10f4f5b6f2ede752bdc62a940ea1e1d1226 1410 the
9e20199a405a248707e4e194e264f8544d50d78b6c3a4149a99e384180bae2bf 1411 lic
73a15ef51d0f74bce7fc4d1287b8d8a639c37581de7f63863957aea115dca7da 1411 the
e651765ec94c99c2ea03cf19aceb85785d656ba08685eb0772747c296340cb54 1411 the
fa825bd46afe21ba64e6bf7e57b46e993422f023dd21c619fd2788513acb7805 1411 the
48d81ece3ea0eef7a0a7df9674295fef687682443c6b40c1248e8a03d2bdc76c 1412 lic
0ab5b01c4cfe6b46c926f8405abb3992c6384dc5869d48cd97a4d2eb3698ddf1 1413 lic
22069ec61f00547a3e440d84e29e10fdd5c7e3d2eec33a492317cede3fed391d 1413 lic
abc013fe95605799098b3a89f86f165fd86f4fb46f21f785068d983f09b75537 1413 lic
1bd5b771c788e64a228c9ab6531bb4b6c1036d6adbce6a3f412b68f06076b65f 1414 lic
72f61e3b04e854dbe739861c1ca9a7d50375cb89e1a0ee1d847f32bf611b9090 1414 lic
d2d700ed053be8f668dc6c9ff04fa241997165ab1053d5685b8fb1f0095d93b5 1414 lic
7df291992406a833d126e7c6d0f36200d9078a759f77b012c1c5d739daf6de31 1415 lic
b62c1c86d8b5163bbc01afb45862969c8c341e7fea5d7c2a12448059a8907419 1415 lic
f4a49b583eb6bf44c2a0a55c71efa6140fec11f026871478506d6abc93427a95 1415 lic
63ecbc7c05af80f5433de723c69b87fe9fb28b8892faf87dee6171ad87569f3b 1416 bsd
85a253fdca75357d8f16143d242204d0c291650df54bf470a94c229f0d848c65 1416 bsd
254b9d3a3cffa03fd6836fab36f4ba15a0eb5585622275620513bfd1bd0a147a 1418 lic
03682f3880fb02ff2c50f6e5fca1d2f110def6d2f917c7fa850495b56dcd78d6 1419 lic
3cbb2e997dedbf9637fde505c7742b3849ffcf75cccd8e8b9fd7265460f36b26 1419 lic
8502bea6fd46f176b2be55e2c5e0faadfe9154327ddfe54987f69462d9014776 1419 lic
4775a6d278479b9fe86e31fa904b5406dd798869e6d08c5aa19e341e543f0086 1420 the
a0bdb0e7f08a814a7f7c13f6ccb6f8c5f52a6aee1172b6485765a7501a251773 1420 the
cd5e66cdec9d270437c8b03a1a1bc29440373e4f0a710021a52958ed14e64777 1422 bsd
e612af111b0f62aac3e107973cd804ade8a118ba3c7034d6824ebdce9852ba2e 1422 bsd
6607a0eb5d5955421012458383c71171e47f52eee7dd669f700645eb32eba5de 1424 lic
c13400e91c47daa83430757a1d536b08563506a4720d1af74323b1cb4115f988 1424 lic
519da61c372d7c39d068845c05912ba87d8502d8566a664e9da0170da51dbbfb 1426 the
86d12be00b963f6f3050e99184a6fffa9e54dab774e1637ec98e91b7a81708e2 1426 the
2c0ee5576214e3bc619c0bbe14fb950ae74729f0a6b0520a8068b02cd7a9e2a8 1428 lic
d0ab1b0f9ded8af8fe23caf5e6d8bbc0597022d83c2402ce8318f29c945afc7e 1428 lic
14decff45b19c2dfd1843ea8746cb84930a683956022f6b58a5273b7e192b209 1430 lic
b33f2aa586c1ac2e5fb9b4c5b4db3c59345df0b7de3c7fd4a675c32d1375ef8c 1430 lic
00e34dae9e23234744b973bd39ee44232fd4ae79913976f71f2e2773ba7219d0 1434 lic
2bfa60ec521af82695507340ca9198af34e99246bc4e57058066a67c998ce340 1434 lic
""",
    "BSL-1.0": """
5fcf89bde8c0c2deb999f4cc626e1aebf90e80fdc5cd334dae008152ef4a1ded 1294 boo
""",
    "BlueOak-1.0.0": """
9d112ef603d3207d4e033c8a2a46961291832b2ee49b6047ca349781c7898a95 1470 blu
6cffa606d4960a0fadb3c8161a99b92c53dbe7b999697a5e26d35cfdc1d80f3d 1471 blu
""",
    "CC0-1.0": """
7ea83353f6a48443a673f3c4eb58917fd6c45b5b9322ba1c20fbbee6cfc5d526 6200 cc0
bd603030b6385d973f65493a99468780d1faae61c77a5841757efb871cc902c5 6217 cre
471f66547bc4cdf104c87ac5a818b67290c55a6942ec3d079c1554eb5a6d7664 6228 cre
a142ae38742c8c4c35f5fa19e0a40ebfa60fc38535daf9c570ca3d7e012e1e32 6664 cc0
96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f 6692 cre
""",
    "GFDL-1.2": """
774142f7f9d180b719ac1fe23dfba3589d91276d948e4dd116cb8811cec60691 19567 gnu
5227da8dcc9f8580958171c0d6055b69caa25ac991b4e471325993fcd241c372 19568 gnu
915561db8eb69b9193eeb710593d298365e0c52787feb731c684977d5b417af7 19582 gnu
4bec76f27f2bbbf8f4f9d121d330eb3657cb4297ef50f8ead8668e0f46ba1d78 19583 gnu
94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60 19583 gnu
5379e6f33e826ba185b23fd11a414555c2161fda481478babd1e73a3ae098a71 19584 gnu
31d1e54824dc6954a36d4d6510f749ab693be943260bc59079362a26ad74ea17 19587 gnu
ab015de2ea383b29c46da47773dc95ec7a83f4b12ca93b0ac744a282aea40be4 19588 gnu
""",
    "GFDL-1.3": """
a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826 22018 gnu
93d6108daecdddc5f284cf8f2512fb0d72f6e9ee12381feb9704ba194b00c3e6 22020 gnu
""",
    "GPL-1.0": """
89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70 9387 gnu
6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc 9415 gnu
6b8aa061ab2468f72680f44d91b7b093a92b1f5b12af8a9ff0e0efa0f1ad9d32 11745 gnu
d3f2fd6ccabfae9813d009b1230c846c9d2184c61967399bebf30901e2c80155 11760 gnu
6ca08526ee81355436001f14a8806abe1b624bd69c193bcb74e2abc8e629ade5 11761 gnu
8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224 11765 gnu
""",
    "GPL-2.0": """
949d7b0a70d9281ea0bb37fd8aa082f26cd4efcfbb376d0dccad043e772c09a0 14412 gnu
7e9e54e0f2519792515bde4df75525868585526e26b4af20f784159a42acec63 14413 gnu
acaf68e303fe7610fff5b930bace57b87821d132bc434f4a104512da48f8bb6c 14435 gnu
88883014c1fe63c13c3188405e7c425b67cc7cb087c7fa51f694dbfb6976bc8e 14436 gnu
71f3bc98cacf711b6e2ff997b37641e59cc5bf623e7c0f0e8343aed2626f4ec9 14440 gnu
01fb54bbeecb4129fbe6ad8f9e17f75e0e6746efafca1b4fc03d2a5b9d8059ae 14441 gnu
78e9c9f811bd1ba04ed6d619d3e51a759305d2f124cee9defa3535ba4a24bd25 14450 gnu
41326808ad324a2d0a7d92184ee37e7903e2f17ceda2f0bdb2610155d8ab5cd9 14451 gnu
d111d1c24a44c987fb91de3ce5aab3ec35d8061a2c8a41ffaa8bb64c47df6960 14451 gnu
dcd7b97a58f002cca117b733640dd811ce0436beab20bbe888234d58c6198aec 14452 gnu
6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808 14455 gnu
bdf38469899e13b914cf4555a4606ddcc8b2faddcedc662286f649b36212f225 14456 gnu
ba8b5323b72bf2f2c5d07074133b38292e0fa23fde8fa48771ba8a04cccacddd 14463 gnu
417e800e7fd34292e96f28ba91c8080a4502d314a20935675860580402e8372b 14464 gnu
b1abfb46077acd6c0450274e16fe4cb4610ec546c090c5977a069c5f74340774 14478 gnu
2abe4f2f5ebff4aa8ed567a0cea0b9820cd074d9d7eda91d90df08701b51faa2 14479 gnu
e249f505e62dffe815578ec3db5a6db73656b478c8009135cab65e1168f7dc96 14479 gnu
e92f1fb18f85245a26c26118f0f9fffa2938ca691a90033b02a7648f9cead700 14480 gnu
e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34 14483 gnu
3417af4a4eb07583be14c0185e9a1834057e320931de2c5bf39c217a03fe79a0 14484 gnu
724c8299687866f11de217ce9f08e16805bc84b71e66d8c4ea1307d371e33a4f 17010 gnu
b1c5aa1739d6987e6a07d17aec22866668fd58e96c5bf8b42f8885db04de1a31 17012 gnu
1188bd946c8b086fe6ea384131bc5e4725728e74e0fe1902762c9c87ec4bd36a 17077 gnu
60337b30a58e450be2a99c6b2cba9832635176b8124745722ec527d590c313b2 17079 gnu
58f387b55eb95a9c5a6ef16e9064e1bfa9420a69181c677ee6eddf6ed1397cfd 17107 gnu
3f6302b11b06e2ba13b2ac80ac77a1979662ab69ce0b459e03a0238dd35d3518 17109 gnu
495877256ecdef82618fbdecb4b93ffbb12ad21a4e2ea8c5ad51cfe666eb14de 17109 gnu
a6feb63b33a8edbd960f568d1de736ddb819bc39c1e9393850c2705a980c2964 17111 gnu
efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821 17117 gnu
42a2063beecb82de51a227e52a22e4acf4fa0d052827262e6bb57835e02e10e9 17119 gnu
""",
    "GPL-3.0": """
092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191 30940 gnu
ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636 30968 gnu
eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a 33406 gnu
9faf4f9b13ca844eeee37346a77dec74f558096ac2b418782a99c8afe4c772da 33408 gnu
a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68 33409 gnu
45d55e6a1f1db973422ccbae8d15b1ad6389e7c384bfc422b46f5e230b86ecaf 33411 gnu
""",
    "ISC": """
280d76b420aeff51730e96577a2466120c91213f03dd50d60107078c498c5b29 676 per
217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a 679 per
929ea44171ff3ef7e5d1c64ee12f9422c4d18c944cd72a089a8c58e61f5f984d 680 isc
77e9889024ef4c09ad3e65c9c303459fdde03c84e2f9d24ba9d7cebb938ff23a 683 isc
be2c29958d15f6c9e0cca655dea648f2af2f5eea658fbade8cf87b8234a39887 684 lic
95f21affa72c75b121b1c8b822c76039d10c6f8db4f0816b83628d1a7b694757 684 the
9cc6f7d1685f457b0a8a5d34813895aae1b707c262f291323834bab4056d27b1 687 lic
08357ca17eb92bc6f254b13828211dd747ea619d8753b90da76215cfcd6f4865 687 the
673f59dc8ad54524704b5b5d2deeb39eec917afad46597b1b7d4f2963edff317 688 isc
0450b501a68aa15c7860e4369868dbf7af56dbcad23de2f5b24e8af7f5e0ebae 688 lic
f172f90a892d869d5d840d5f4363218a9b21bdb1bd3925ba9c752d1660134fee 691 isc
7745bd8f8e46ace2b2ba3a61e08890c8758cc8009e80ce23e9edf5450b3d8776 691 lic
8281b7122b87e54b97a6183786fef9b33350db9bfb9141855ea93e09543e1fcc 692 isc
11f6dd2f17524550611d4ecbdca9abfcffb8dfe439502dbfe9741a80a14fa18f 692 lic
8ee0d4f927294d5cfe44a2a4b1faecb347cc94d0e53edd910b1abc0f6527865f 692 the
23651ce8a73abaa8fad9143faad3fca843b5de6baf345008f65c453ea5685fb1 695 isc
c5087cb0331de99b66e6b171d719d7e988e37439f496fb92fa635b3c5b0bfc08 695 lic
40e6eb51c3b409d93549806b55b249c261dab149d19b56cc163624f39a08b1db 695 the
1800e228a20cfaf2b2b3c1dcf6400e2bce599415410f4b6d56c9a92ba1faf275 696 lic
d8ca84128f00bae40f45c9b35bc69e917d4fcd65e71927bc42818061289b9d42 696 per
a285b2987fbd98096b971c73f42998e424fd3014a9690457259734f639dee8eb 696 the
dc9e03d582deb9b78082d810a9cc003f9aa2ec813755061d8f04fb3f17961883 699 lic
88b7717fcdd81146db5806f169a2882599b1b6575d65b88971edaa913b7dbfa4 699 per
5456fff23cf44064ff54d9d973cf8a7204e2788759d3d01ba3de38afc4515eee 699 the
d16c2ad544bd34bd44d388776ee259a06b02d1ff1864a6df7de7d4a0c8793822 700 isc
ce36277c33e2777d7c69c9921ee4df886a94714098098c23e961dec324e79c65 700 lic
cfe22ddb269158dee4178780623282e88a8b0c12fb1b6065cffa3bc29eb59063 700 lic
717ea7278ffdf8b98ce81331489e6afd94f1d49242a973c337284fcc3c0583b6 703 isc
0521cc0b445c58f7aed571207d9e78aac2e610e699855ed136774955094ea79f 703 lic
f94b28f6bb1ff23c90e70bc853f562c062dcb509ddcb726673690d231d389a9d 703 lic
169687df309068d86d25384f6d1aa5e4f43e302c67a336eb51475ec820cdd33e 704 lic
5052a6866c651a054f7bbe92952569ca9d782925f064205a30d91882ba26f752 704 lic
3b07929e3e36e07c30fe8f6d6f884baf32f3469e77758888e39e03f2da589007 704 the
7489508cf38462c4786ab57fb0089bc28e00ea118d579c3998438b4084941c50 707 lic
a3a437abfc8c2ec9bee751673af5c02036c0df0ad20307d021a302bb0441d92f 707 lic
6d2d90eb871d186fee33f3d19c8c9fc8455d7ea9c9ce8c87f9f23b9731cbe469 707 the
2f7ff835ad84c784a0716913eaec1339ce1b7ca3c06c16971c8e8950cccc6414 708 isc
d4170ce57b1bb6be5a7658fc6e34be29567df73445f8cb785cfc854c079a9cd5 708 lic
2b614fb2c18253fb7c1d5d24276593e12d81b854b5e79442a26885adc7ddc0c0 711 isc
5d70d0e93454a330a039fc4749222e527e95cbdc7608c994554c4ef3feb1c9a2 711 lic
e42559b4edd3d3b7b3a2e0874dd9ef2740ab102223705c1f6998542980c9fb20 712 isc
c5d2d75f0b461bee89e1913259af872344243992708098f80d24526af090ac7e 712 lic
cc9b23110c1c8e319dde4d36f90f7f67a0aceccac0ce41c48af416b80a65c072 712 the
c7ede2859b4f8f3ae953b5334a7b2ca80169f00969af7e6583f61194e54f3462 713 int
f26fdfe23444812e584b691805a70612d9b92b91ea7e51d4d69020d32c25bb30 715 isc
559efc8d86946acc94950f2b074dcb39713577f1234e89a43469302218726efb 715 lic
c372ed4ac57c4fe92983143d1c292c964b7eab9f9836fcdb124c2bc0c9e83940 715 the
d87859fb844ba234c8d392114dd470cad2e35969ab569aa1001c66bd8c88f16b 716 int
83809988b9c3114a7e8b7d0df781703a6a945ad8c676896bcfd90cfd23f411b7 716 lic
aef35960a5f0697d8156d6f16c35977d6b0fc762415707872a4f52d03a1e5e49 716 the
51fb771e7d1708a71d69dafa4eda88d46ccfb2a5dfb3c58ad9c7a90240488139 717 the
510ddc66e1cd7e970e7871473740266566eee1c4b9f3f0cc06b4d7bb407dc276 719 lic
0b40e27a164692ba210ad55f2c161d9882d13b68637a3a855dcc27b0eefecc0e 719 the
a478e8e75b95c8101a509eb1d9c799ab3c28ad8a56d83ab1905f130114c20d4c 720 lic
a81aba1973144c907bdb530114d3d178500ad1bd11c0e1582a7d33f156fd2ff8 720 lic
e27a71754b97f35607196b37b80b122fff13591133a2e20ed29ae84ab59f9a45 720 the
04e7dd620f190ddd86bfeba030a30770645c02ac0e1b44ecb108ddc80394e26a 721 lic
cb33bc0c19103d11c3079eca5706f4953c77a3a1b122de259200eefc2801f1dd 723 lic
dbe692e33c1e9475dc22ac1e7a816fd56e69590c90b1ee6ddab4406c53f3a5a7 723 lic
10339608c2455191985acb8568384042619cda368ec2ca8835dfe497e76907cb 724 lic
c2bdd8460b51189bcb2939bee81c0ce527fbc5df447a324dfb92e7893000adcd 724 lic
06c7c3f390d7376ad560208cddd72ae2832dfd17489edc9b7064d2d6002b7f5a 725 lic
b8dfab713af1189f7b57b8a33e7b43343101666b11ccd544f9fc83685faed8e8 727 lic
96662b6b457c8ced363f88c628928b562ab71900de2301fbe17fd2a6a5aaf8d3 728 lic
0dd8b22db87585b380cb176f576246f5e8440146f667e31c53e397fe4dde9a6e 733 int
ddb1da5c03947b916b6d488d1c0bdf543d0b734673b520897bfd5eaf28fafe68 736 int
bb1a1c248ae2b6070abae7385b653be7a35ba49ddd38f16a40083a7c9042a594 737 the
30941695d95ccf86bf2b9f926322dff104d2f9e764b3e3eda5ccd4062b1b7a93 740 the
04ac514027ffd161bed185470259675f309ad7ce620d1ec337197652e229c6ca 741 lic
8914cd82487ed76e6a322cc75fcc2fc73e3291313e18420375f1e9fc680f0ab7 744 lic
78cd8c9ec18be20ba05165dd1d9196e5fb751ecd4935aae002dc1117145a3a8e 745 lic
e94b5c36466e2835521642bcd8e2320d080a97d76b105374ec4c32f6df09332c 748 lic
""",
    "LGPL-2.0": """
cbc927caf696ef44b2fbebe29ffa45a5fccf0a64c78f2b85678a11032ebb3318 22229 gnu
dc842683831d008ff5f32600206cfd765e4d05df71fe831b1b4b31462fa2fff1 22244 gnu
2652838d994cbfd49626674c95d3dd21f6f86da9dcd7b97e2a33347147ba5323 22245 gnu
430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2 22249 gnu
d40504a2bf1a1a86ee76e642ced31126577d21774b1ac0a222ce730ec78d7108 22257 gnu
5ce88337a2fce97b0f2b6aac63afc49927c0dc31e15bf530a83e603e1d298d8b 22272 gnu
09bda551cd6a1058f0e9053b4e2fcc0bfb193e8bb1e1485734c5113235b4a30d 22273 gnu
504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260 22277 gnu
feb45efa998ac9d6ca85b1b2b7dfb124a14b1e88f579d2de38fe3a7970ce7380 24090 gnu
8e1ec403722434c2951c2e88e9802906c46d9e8bfa59fc4a50fa127211918f01 24099 gnu
084782a05c82d5e85c704f06bab601971e84b3b9b90a51c95ffcff2b342d9cf2 24120 gnu
bdb969a377f6160f4ad0ed61171a77004650a9c2517d62828be29f35b6bf6b31 24122 gnu
c7de4b21da394bbb98407cbdd151af9fe43076eccce5ecd393e12a1eb70a3bfc 24129 gnu
61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908 24130 gnu
5d55350b4669490b0e66370e797e3ad2b94c2f2df83fc528f03e4ef706914e73 24131 gnu
0e3c184176a70698802350b8f697a92e908601a66f8f622e8d4c08c9e90e0a8f 24139 gnu
""",
    "LGPL-2.1": """
4f163e21ac81a5bb5b92c19ede75a32428e1338af052850b5a7c1162f56ca800 23294 gnu
22c89dcbeb088cc272f59d1d0185b01e571f6eeb4c677b6ebe683a355ea92717 23295 gnu
925c28788af11361f32b5b10dbeb4454be64e8448ed4a7c0926618a5d8a85bfb 23317 gnu
e8569a0bd486071c6889615f7a331a9c15914f9f684e92e729d2b90d5bed08f9 23322 gnu
75fd50abdf9b6ede6e1241986dd3e5850aa7c83b83892f5bce9e206765724836 23323 gnu
df8b7d554d9ba4683d95046dc0cd8fdf6c063841a3cfabcf242ab40e69237421 23332 gnu
1d2a09e288311515cd0682b55db758224412a4901ca0578bf16420229d5190c4 23333 gnu
bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df 23337 gnu
3bde1ca18489d8594a2c0c04b5ae1003c1795d1680675f4ef758325e1e1c3169 23345 gnu
a5ac783c64dc7fa3fe7b641692ee7b8da491bd87f613c9bb99618a9469e71c47 23360 gnu
5c42345581e1857951a2f5c540eae7981a9540e2d41028f448a195bb48dd33f0 23361 gnu
48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4 23365 gnu
5db6a0cf025514ea4a904dd0c2731b3a48aec5259d5f1ec782685806040d7b6a 25110 gnu
45ab1a2a290e74e8c905ed1fbb6a81f1d48fe964330aa7855ba1aa1f88306f09 25112 gnu
0de2e3ba00ed5f309ce9d71663e50ea414063f6e46865f2d80d4ad038f268c87 25177 gnu
bd06b7347431b0fc243c0e32d1668ab362329b4a591386570abd310334f6fbdb 25207 gnu
e8379077377b4f1cf6d306654dca012e99fec5e9a13474071c353ba3557fc48b 25209 gnu
4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891 25217 gnu
""",
    "LGPL-3.0": """
aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be 7104 gnu
""",
    "MIT": """
0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c 988 per
6733127d88b7d3bd59c42da120690dbdff1e658acf3fa3e2448092079ad6999a 992 mit
8299a982df02c00dd2479ced5674969eb8a55addfcc252fcc582a269ed31444c 996 lic
bca78cdb16477c39b02eb3a21de994f3ae88bcb8d7ef83b287b8834c29d35217 996 the
f6977bef8312da49f220a7043e358dc5a0eabeb03043faa779ca620a540879bd 1000 lic
35a446201226de6b27cfb7106d0f6c697f63bfeac2913dcf89024911e66ef164 1000 mit
0ae6a1449c55564f09306c58e84bcf7429809a582562aa93352d4acfec8c67cf 1002 exp
a5ce6c81ffcb2384ac0f3c4f7015fb29cdba06da1b4a341a4b7d6029a38c5926 1004 lic
7c3366b22b9f0d6a198b2c29bd1c4b663b2d55eacbd066146e5476c4b8ff1ce4 1004 mit
6ad3654379e72bbdf8478d5c90fb1e2525aba033fbe675e0ef2248aac67c0f6f 1004 the
b8a71e4158193ca30a118a5d9e0de2cc61f45c36b294a7f266f377fce36c9e1e 1006 mit
d894675954a3d2aba8171e5a34d113667b9040cde3760ce9d2f5eda36b449011 1006 the
f03878854cecc692609b26d090b3a22e0ce9f6da76bcf9afd9c2f5da113efa74 1008 lic
6c833965e9ca4cf8095655005226f24fe8bf7b1605dbe513204837a7371fa127 1008 the
933b66f6a18bc483296a6471e5db0ce59bd6d326df58b1ebc6fe02d72493ab63 1010 lic
5cc54dfdbfc327aff07ff30932e62bfb1c6a48d4d8ce0f138602dd144d4f2f20 1010 the
2aa22b974a81776467cfa9a3794e2798bb77862c5d85bbb27e03385cc67f4907 1012 lic
5c1bf9c50d78d1b927ec210b29a8236bc2dae0f29af35585f88be8d0acf343b0 1012 lic
6acefb5d31580c96edb0946e21c81027bff92c55692b049f48964bbc84a85bdb 1014 lic
fc7249e310d8c568bd4b3b0896b486c20a83c537c1b411113244a9e414fe6fad 1014 lic
27206b521a0169405a78d92316214921ad81734ce38e37acd1c623f74e1fbf25 1016 lic
e262a21777a99d4e49f0724e4abb941e967efc309b669745fba87a4266ecc886 1018 lic
""",
    "MPL-1.1": """
fcb579371133afd771fed87cd5d8c6dc5648746c9945d4adf08ec5c79aba5c61 22319 moz
1cfb6cca26abe2169c9c61164807107b2d4a0b64955a2cf2de46fad3483acda1 22320 moz
""",
    "MPL-2.0": """
2cec6f733aa157c2d0b72e9669f75ca354f332218fcb5a3a885931f385272a04 13591 moz
caf9d4e1f6fca18ed46ff05ad9b7c959d82fe9d8130f0cff25fae5185c9726dd 14108 moz
428586135055bb1aa954b4d4d4f33e56e4689124bf9e8007fa0e3e39df124c88 14109 moz
95f6a0d094cf3da6a140310541c7b576789031b600469b70877b34f97918e4c9 14271 moz
3dacd2c104719e7227969cbdcc7d581518827199e830b9379627eec0a32f8ab7 14272 moz
""",
    "Unlicense": """
e2380bdfe57ca73b01d0b1848a4ee630998d729b260e63082b9267100b4a7229 1170 thi
8d3909f4543649cfba0b0b1fc765c67acf3736106a78237ea2972f83eaa7dd3e 1171 thi
f3fe323bd4fc101557e511acba9fe95d02a1b2511e68dca61f1f23638b62f218 1178 lic
e152b88672689920dad1ae8b945f06308d59f4f3d4b80416efc0fd4ae251e44c 1179 lic
fc1f640c3081f07200157ecf84866a527c48cd3f1ae37f29a2631e58e7adbc0a 1180 unl
4f4764c3ad6a14dbec405182157578976513668d95ccff6a668e5338ef835fc1 1181 unl
e004e218cb49cc5380ae88b74959546d5ffade35d8fa0f2d1fe2c87f91a33b89 1184 the
e0a799e7d185f19d7fdcb7cb051a4177ef6512052fc563b932e65ca1e5805e14 1185 the
e32c7715f82edf33e50f1e469c182e8a6b6b45e5200f4b9c576d2fdf087108d1 1188 lic
93c91a3a0f999f1a83bbe300577ac386f395f4e24b8112c679c00fa2624880a4 1189 lic
7171da653fea21163a1ffb28fc4a157a56fe91996c41bedffa65c427bdfd7d6b 1192 lic
28c412902b489049ba78065a2e0e50e9f74d60db7efe3ee12bb5685cdc0beef3 1193 lic
""",
    "Zlib": """
1b8c5cd52eceb19ab0bc3cb40be110b1c0e7fa2671a3fe5866e59dd1502e69c7 784 thi
c40e1a2cabaa08edfdf368c29431ae026746c884d8873ac104aac49601e4bfaa 789 zli
742d48d97563bfe71eb17cf695fab38a049f0b6c98ac29a6eb1c8eee5d757da8 792 lic
552b41c51633712fce1e97b07f2c368e5663cbca21c48ca336df1c006d055e53 793 the
894b351fa845c45553992d27682e59e1fa9c1df639a0d8d01399393ca7f7cccd 797 lic
99618428d879198d4ae824db7ad07a9d0f9214f15429de52839cbe667713f21a 797 zli
858c685e32131369387870cb13acbba95eb47589b9a7efe81920de3a853d48c0 801 lic
ee37bc3ccba61ff28a10c05f28bdabf7466db400a75d9a1890fb865cda23e145 801 the
934a0108ab7101d45c9b0ac6f6774cbf6da6427036e057c269c3231274f06cdf 802 zli
a5077e3bd5e1fddc16e8af8710c266a83f01fdf5b8008ec357d075ae8185f8b2 804 zli
0330e5b317b9946c10d766627589691fd02bb7dd97316ef74149786ae690bb10 805 lic
c92708742e0f6512ffa5397e81fb47402850773c99871c6d9bc584b44236ac11 806 the
e8b4b40ce77fe1c6b396712780f759e806aa4252d6177655c74c2f9e80b083db 808 the
422e7acbdfc6e5774737402e7e314b3c1918e25ec6938f1af767b2cc021c67b3 809 lic
136738ebc2fe881a2a854c6040d97f399637646dba97d20563d8874cd37b4442 810 lic
16798e1f83792d147a2156781e328e767dd5f61583a392c0e9f468afd5f65b6e 812 lic
948d68e816804bc02150ed23257fc4b0f52cc6eeafdb843c1a1b09cac2b36210 814 lic
2de1e177dca06c3ecefad161099680762a01fbff7654376020c0fedbfd5a0b3f 816 lic
""",
}
